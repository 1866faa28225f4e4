"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

Both tokenizations are sparse matrices of tokens by bytes, A and B.  The product
A·Bᵀ holds the bytes that each token of one shares with each of the other, which
links them.  Where tokens of both end at the same byte, the text falls into groups;
the product of the matrices of tokens by groups links all tokens of a group.

How often two tokens are linked is counted over the whole corpus.  Texts are linked
in chunks.  A chunk names each of its pairs of tokens once, so counts are added up,
and sent back, for pairs of a chunk instead of links of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import bpe, tokens
from starhouse.llm.staging import stage

#: Characters of texts that are linked together, and bytes multiplied at once; one longer text or group goes alone.
CHUNK_CHARS, BLOCK_BYTES = 2_000_000, 1_000_000


class Csr(NamedTuple):
    """Compressed sparse rows: row i has ones at columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def product(a: Csr, b: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of the non-zeros of a·b, row by row.

    As in Gustavson's algorithm, row i gathers the rows of ``b`` named by the columns
    of row i of ``a``, and adds up what meets in a column.
    """
    sizes = np.diff(b.starts)[a.columns]
    before = np.cumsum(sizes) - sizes
    gathered = b.columns[np.arange(int(sizes.sum())) + np.repeat(b.starts[a.columns] - before, sizes)]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    keys = rows * b.width + gathered
    keys.sort(kind="stable")
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // b.width, keys[first] % b.width, np.diff(first, append=len(keys))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token of A, token of B, shared bytes) of tokens, given by where they end, that overlap.

    Works in blocks that end where tokens of both do, so no link crosses one.
    """
    found, start = [], 0
    while start < (common[-1] if len(common) else 0):
        end = common[min(np.searchsorted(common, start + BLOCK_BYTES), len(common) - 1)]
        (a0, a1), (b0, b1) = (np.searchsorted(ends, (start, end), "right") for ends in (a_ends, b_ends))
        a_sizes, b_sizes = np.diff(a_ends[a0:a1], prepend=start), np.diff(b_ends[b0:b1], prepend=start)
        size = int(end - start)
        a = Csr(np.concatenate([[0], np.cumsum(a_sizes)]), np.arange(size), size)
        b_transposed = Csr(np.arange(size + 1), np.repeat(np.arange(b1 - b0), b_sizes), int(b1 - b0))
        i, j, shared = product(a, b_transposed)
        found.append((i + a0, j + b0, shared))
        start = end
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def shared_groups(a_groups: np.ndarray, b_groups: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """(token of A, token of B) of tokens in the same group, given each token's group."""
    a = Csr(np.arange(len(a_groups) + 1), a_groups, n_groups)
    b_transposed = Csr(np.searchsorted(b_groups, np.arange(n_groups + 1)), np.arange(len(b_groups)), max(1, len(b_groups)))
    return product(a, b_transposed)[:2]


class Tokenized:
    """Texts with their tokens by both tokenizers, as one run of bytes."""

    def __init__(self, texts: list[str | None], tokenizer_dir: str | None):
        byte_bpe, pieces = tokens.load_ordinary(tokenizer_dir), tokens.load_pieces(tokenizer_dir)
        none, a, b = np.empty(0, np.uint32), [], []
        for text in texts:
            parts = bpe.halves(" " + text, bpe.LEAF_CHARS, []) if text else []
            ids = bpe.join_tree([byte_bpe.encode(p) for p in parts], byte_bpe) if parts else none, pieces.encode(text) if text else none
            written = (" " + text).encode() if text else b""
            whole = all(b"".join(map(v.bytes_of.__getitem__, i.tolist())) == written for v, i in zip((byte_bpe, pieces), ids))
            a.append(ids[0] if whole else none)
            b.append(ids[1] if whole else none)
        sizes = [np.array([len(v.bytes_of[i]) for i in range(len(v.bytes_of))], np.int64) for v in (byte_bpe, pieces)]
        self.a, self.b = (np.concatenate([none, *x]).astype(np.int64) for x in (a, b))
        self.a_ends, self.b_ends = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        #: First token of each text, and the end of the last one.
        self.a_first, self.b_first = (np.cumsum([0, *map(len, x)]) for x in (a, b))
        self.common = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        self.a_groups, self.b_groups = np.searchsorted(self.common, self.a_ends), np.searchsorted(self.common, self.b_ends)

    def groups(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, in order."""
        words = np.empty(len(self.a) + len(self.b), object)
        # A token stands behind the tokens of its own kind, and those of the other kind in earlier groups (A's: also in its own).
        a_place = np.arange(len(self.a)) + np.searchsorted(self.b_groups, self.a_groups)
        b_place = np.arange(len(self.b)) + np.searchsorted(self.a_groups, self.b_groups, "right")
        for ids, groups, place, close in ((self.a, self.a_groups, a_place, "|"), (self.b, self.b_groups, b_place, ";")):
            names = np.array([f"{i}{c}" for c in (",", close) for i in range(int(ids.max(initial=0)) + 1)], object)
            closes = np.diff(groups, append=-1) != 0
            words[place] = names[ids + closes * (len(names) // 2)]
        first = self.a_first + self.b_first
        return ["".join(words[i:j].tolist())[:-1] for i, j in zip(first, first[1:])]


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        chars = frame["text"].str.len().fillna(0).cumsum() // CHUNK_CHARS
        for _, chunk in frame.groupby(chars):
            yield chunk


def token_links(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", within: str = "bytes", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per linked pair of tokens: places in the text from 0, and ids.

    Tokens are linked that share ``bytes``, or a group with ``within="groups"``.
    """

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _chunks(frames):
            t = Tokenized(frame["text"].tolist(), tokenizer_dir)
            i, j = overlaps(t.a_ends, t.b_ends, t.common)[:2] if within == "bytes" else shared_groups(t.a_groups, t.b_groups, len(t.common))
            text = np.searchsorted(t.a_first, i, "right") - 1
            yield pd.DataFrame(
                {"id": frame["id"].to_numpy(object)[text], "a_place": i - t.a_first[text], "b_place": j - t.b_first[text], "a_id": t.a[i], "b_id": t.b[j]}
            )

    found = _texts(docs, id_column, text_column).mapInPandas(link, "id string, a_place long, b_place long, a_id long, b_id long")
    return found.select(F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), *found.columns[1:])


def align_tokenizers(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens, groups and links of every row's text, with corpus-wide counts of the linked pairs.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count what the text has.
    ``count_sum`` adds up, over its links, how many links of the corpus join the same
    two ids; ``n_best`` counts the links whose pair is the most frequent one for its id
    of B, ties included.  ``groups`` lists the ids by group, or is the SHA-256 of that
    list with ``digest``.  NULL and empty texts, and those that either tokenizer does
    not give back unchanged, have no tokens and an empty list.  Repeated rows and ids
    keep a row each and count each time; other columns are not read.
    """

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, pack = TaskContext.get().partitionId() << 33, zstandard.ZstdCompressor(1).compress
        for frame in _chunks(frames):
            t = Tokenized(frame["text"].tolist(), tokenizer_dir)
            i, j, _ = overlaps(t.a_ends, t.b_ends, t.common)
            pairs, place, times = np.unique(t.a[i] << 32 | t.b[j], return_inverse=True, return_counts=True)
            first, groups = np.searchsorted(i, t.a_first), t.groups()
            yield pd.DataFrame(
                nothing
                | {
                    "chunk": number,
                    "id": frame["id"].to_numpy(object),
                    "n_a": np.diff(t.a_first),
                    "n_b": np.diff(t.b_first),
                    "n_groups": np.diff(np.searchsorted(t.common, np.concatenate([[0], t.a_ends])[t.a_first], "right")),
                    "n_links": np.diff(first),
                    "groups": [hashlib.sha256(g.encode()).hexdigest() if digest and g else g for g in groups],
                    "links": [pack(np.diff(np.sort(place[x:y]), prepend=0).astype("<u4").tobytes()) for x, y in zip(first, first[1:])],
                }
            )
            yield pd.DataFrame(nothing | {"chunk": [number], "pairs": [pairs], "times": [times]})
            number += 1

    def total(of_texts: pd.DataFrame, of_pairs: pd.DataFrame) -> pd.DataFrame:
        known = of_pairs.sort_values("place")
        n, best, unpack = known["n"].to_numpy(), known["best"].to_numpy(), zstandard.ZstdDecompressor().decompress
        links = [np.cumsum(np.frombuffer(unpack(x), "<u4")) for x in of_texts["links"]]
        return of_texts.drop(columns=["chunk", "links"]).assign(n_best=[int(best[x].sum()) for x in links], count_sum=[int(n[x].sum()) for x in links])

    counts = "id string, n_a long, n_b long, n_groups long, n_links long, groups string"
    nothing = dict.fromkeys(["chunk", *re.findall(r"(\w+) (?:long|string)", counts), "links", "pairs", "times"])
    linked = stage(
        _texts(docs, id_column, text_column).mapInPandas(link, f"chunk long, {counts}, links binary, pairs array<long>, times array<long>"), "linked"
    )
    pairs = linked.where("pairs is not null").select(F.col("chunk").alias("of"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair"))
    pairs = pairs.select("of", "place", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times"))
    n = pairs.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b_id", F.col("pair").bitwiseAND((1 << 32) - 1))
    highest = n.groupBy("b_id").agg(F.max("n").alias("highest"))
    n = n.join(highest, "b_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    back = pairs.join(n, "pair").select("of", "place", "n", "best")
    texts = linked.where("pairs is null").drop("pairs", "times")
    found = texts.groupBy("chunk").cogroup(back.groupBy("of")).applyInPandas(total, f"{counts}, n_best long, count_sum long")
    return found.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), *("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    )


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
