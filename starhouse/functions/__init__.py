"""Column expressions shared by the operators and builders."""

from starhouse.functions.parsing import (
    day_from_text,
    int_from_text,
    int_from_text_strict,
    int_without_commas_strict,
    is_int_text,
    run_date_lit,
)
from starhouse.functions.text import NOT_APPLICABLE, fill_missing_text, text_or_not_applicable

__all__ = [
    "NOT_APPLICABLE",
    "day_from_text",
    "fill_missing_text",
    "int_from_text",
    "int_from_text_strict",
    "int_without_commas_strict",
    "is_int_text",
    "run_date_lit",
    "text_or_not_applicable",
]
