"""Letter trigram model and plain words of a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Codes 1 to 26 for a to z in either case; 0 stands for anything else, a word's edge.
CODE = np.zeros(256, np.int64)
for _i in range(26):
    CODE[ord("a") + _i] = CODE[ord("A") + _i] = _i + 1
SIZE = 27
#: A word counts as known if so many documents have it.
MIN_DOCUMENTS = 3
#: A task passes on its counts when it holds so many words.
WORDS_TOGETHER = 500_000


def codes(text: str) -> np.ndarray:
    return CODE[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]


def trigram_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, table[a, b, c], from all rows of one text column.

    Each task sends at most one count per trigram, so the result is small
    whatever the corpus; its counts cover every text.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE**3, np.int64)
        for frame in frames:
            for at in range(0, len(frame), 100):
                c = codes("  ".join(frame.iloc[at : at + 100, 0].dropna()))
                total += np.bincount(c[:-2] * SIZE**2 + c[1:-1] * SIZE + c[2:], minlength=SIZE**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    counts = np.full(SIZE**3, 0.1)
    for row in texts.mapInPandas(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] += row["n"]
    table = counts.reshape(SIZE, SIZE, SIZE)
    return np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


class _PlainWords(dict):
    """The word each token is, without punctuation behind it, or "" for what is no plain word; worked out once a token."""

    def __missing__(self, token: str) -> str:
        word = token.rstrip(".,;:!?")
        self[token] = word if len(word) > 2 and word.isascii() and word.isalpha() else ""
        return self[token]


def _counted(seen: Counter) -> pd.DataFrame:
    seen.pop("", None)
    return pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"word": object, "n": "int64"})


def plain_vocabulary(texts: DataFrame) -> DataFrame:
    """(word): words of three or more letters a to z that stand alone between spaces in several texts of one column.

    With MIN_DOCUMENTS texts, a word is known from others than the one it is looked up for.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, plain = Counter(), _PlainWords()
        for frame in frames:
            for text in frame.iloc[:, 0].dropna():
                seen.update({plain[token] for token in set(text.lower().split())})
            if max(len(seen), len(plain)) > WORDS_TOGETHER:
                yield _counted(seen)
                seen, plain = Counter(), _PlainWords()
        yield _counted(seen)

    counts = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_DOCUMENTS).select("word")
