"""Exact BPE encoding of texts of any length by tree concatenation.

Texts up to ``leaf_chars`` are encoded whole.  A longer text is halved until its
parts are short enough; the parts are separate rows, encoded in parallel, and
joined pair by pair.  At a join only a window of tokens around it is encoded
again; the window grows until its outer tokens are the ones both sides have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.llm import tokens

LEAF_CHARS = 65_536
#: Tokens at either end of a window that must be those of the sides before it is accepted.
AGREE = 4
#: Texts of a batch that are in memory as Python strings and token lists at once.
TEXTS_TOGETHER = 256


def encode(
    docs: DataFrame, id_column: str, text_column: str, tokenizer_dir: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """(``id_column``, token_ids array<int>) for every row of ``docs``.

    NULL text is encoded as the empty text, which has no tokens.  Repeated rows
    and repeated or NULL ids each keep their own result row; other columns are
    not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    schema = T.StructType([docs.schema["id"], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokens.load(tokenizer_dir)
        for batch in batches:
            for rows in few_at_a_time(batch):
                ids = [bpe.encode(t) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("id"), _lists(ids)], ["id", "token_ids"])

    def halve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        special = list(tokens.load(tokenizer_dir).special)
        for frame in frames:
            for row in frame.itertuples(index=False):
                parts = halves(row.text, leaf_chars, special)
                yield pd.DataFrame({"row": row.row, "id": row.id, "part": range(len(parts)), "text": parts}).astype({"id": object})

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokens.load(tokenizer_dir)
        for frame in frames:
            yield frame.drop(columns="text").assign(ids=[bpe.encode(t).astype("<u4").tobytes() for t in frame["text"]])

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        bpe = tokens.load(tokenizer_dir)
        parts = [np.frombuffer(x, "<u4") for x in frame.sort_values("part")["ids"]]
        return pd.DataFrame({"id": pd.Series([frame["id"].iloc[0]], dtype=object), "token_ids": [join_tree(parts, bpe).astype(np.int32)]})

    kind = docs.schema["id"].dataType.simpleString()
    long_texts = docs.where(F.length("text") > leaf_chars).withColumn("row", F.monotonically_increasing_id())
    parts = long_texts.mapInPandas(halve, f"row long, id {kind}, part int, text string").repartition("row", "part")
    encoded = parts.mapInPandas(leaves, f"row long, id {kind}, part int, ids binary")
    short = docs.where(F.length("text") <= leaf_chars).mapInArrow(whole, schema)
    return short.unionByName(encoded.groupBy("row").applyInPandas(joined, schema)).withColumnRenamed("id", id_column)


def decode(token_ids, tokenizer_dir: str | None = None):
    """Column of texts from a column of token ids; special tokens are kept."""

    @F.pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        bpe = tokens.load(tokenizer_dir)
        return ids.map(lambda x: None if x is None else bpe.decode(x.tolist()))

    return texts(token_ids)


def halves(text: str, leaf_chars: int, special: list[str]) -> list[str]:
    """``text`` cut in two again and again, never inside a special token, until each part is short enough."""
    if len(text) <= leaf_chars:
        return [text]
    cut = len(text) // 2
    for token in special:
        inside = text.rfind(token, max(0, cut - len(token) + 1), cut + len(token) - 1)
        cut = inside if inside > 0 else len(token) if inside == 0 else cut
    if not 0 < cut < len(text):
        return [text]
    return halves(text[:cut], leaf_chars, special) + halves(text[cut:], leaf_chars, special)


def join_tree(parts: list[np.ndarray], bpe: tokens.ByteBpe) -> np.ndarray:
    """Ids of the whole text from the ids of its consecutive parts, joined as a binary tree."""
    while len(parts) > 1:
        pairs = [join(a, b, bpe) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


def join(left: np.ndarray, right: np.ndarray, bpe: tokens.ByteBpe) -> np.ndarray:
    """Ids of two neighbouring texts put together.

    A window that has reached the far end of a side needs no agreement there, so
    in the worst case both sides are encoded again as one text.
    """
    size = 4 * AGREE
    while True:
        a, b = max(0, len(left) - size), min(len(right), size)
        a, b = _character_start(left, a, bpe), _character_end(right, b, bpe)
        window = bpe.encode(bpe.decode_bytes([*left[a:].tolist(), *right[:b].tolist()]).decode("utf-8"))
        starts = a == 0 or np.array_equal(window[:AGREE], left[a : a + AGREE])
        ends = b == len(right) or np.array_equal(window[-AGREE:], right[b - AGREE : b])
        if starts and ends:
            return np.concatenate([left[:a], window, right[b:]])
        size *= 2


def _character_start(ids: np.ndarray, at: int, bpe: tokens.ByteBpe) -> int:
    """Nearest token at or before ``at`` that begins with a character, not within one."""
    while at > 0 and bpe.bytes_of[int(ids[at])][0] & 0xC0 == 0x80:
        at -= 1
    return at


def _character_end(ids: np.ndarray, at: int, bpe: tokens.ByteBpe) -> int:
    while at < len(ids) and bpe.bytes_of[int(ids[at])][0] & 0xC0 == 0x80:
        at += 1
    return at


def few_at_a_time(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in slices that share its memory."""
    for start in range(0, batch.num_rows, TEXTS_TOGETHER):
        yield batch.slice(start, TEXTS_TOGETHER)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    values = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
