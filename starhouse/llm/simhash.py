"""Near-duplicate documents by SimHash, found by hashing the ball around every fingerprint.

Two fingerprints within ``max_bits`` of each other have a common neighbour within
half that distance of both.  Every distinct fingerprint therefore emits all its
variants up to half the radius; fingerprints that meet on a variant are linked
after their distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.components import connected_components
from starhouse.llm.staging import document_key, stage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingle hashes whose bits are summed at once.
BLOCK = 65_536


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    size = min(shingle_words, len(words))
    if not size:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: len(words) - size + 1].tolist()
    spans = zip(starts, (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a signed 64-bit column ``fingerprint``; NULL text has no words."""

    @F.pandas_udf("long")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            bits = np.array([fingerprint(t or "", shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(bits.view(np.int64))

    return docs.withColumn("fingerprint", column(text_column))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    A variant can be met only by fingerprints within half the radius of it, 65 for
    two bits, so its group is small whatever the data.  Each member is linked to
    the group's smallest; members of an odd radius's group that are too far apart
    are compared with each other instead.
    """
    half = (max_bits + 1) // 2
    masks = [sum(1 << b for b in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = prints.select("fingerprint").distinct().select(
        F.col("fingerprint").alias("b"),
        F.explode(F.transform(F.lit(signed), lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("variant"),
    )
    met = Window.partitionBy("variant")
    if max_bits % 2:
        others = variants.withColumn("near", F.collect_list("b").over(met)).where(F.size("near") > 1)
        links = others.select("b", F.explode("near").alias("a")).where("a < b")
    else:
        links = variants.withColumn("a", F.min("b").over(met)).where("a < b").select("a", "b")
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per row of ``docs``: id, document key, fingerprint and ``component_id``.

    ``component_id`` is the smallest id reachable over links, NULL where no
    document reached has an id.  NULL and empty texts share fingerprint 0.
    Repeated rows keep their own result rows; other columns are not read.
    """
    keyed = docs.select(
        F.col(id_column), document_key(id_column, text_column).alias("document_key"), F.col(text_column).alias("text")
    )
    prints = stage(with_fingerprint(keyed, "text", shingle_words).drop("text"), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min(id_column).alias("smallest"))
    reached = connected_components(linked_fingerprints(prints, max_bits))
    named = smallest.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = named.join(lowest, "component").select("fingerprint", "component", "component_id")
    return prints.join(classes, "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: its smallest id.

    Groups without any id keep the document with the smallest key.  Of repeated
    rows, equal in id and text, one stays.
    """
    found = near_duplicates(docs, id_column, text_column, **options)
    first = F.min(F.struct(F.col(id_column).isNull(), F.col(id_column), F.col("document_key"))).alias("first")
    kept = found.groupBy("component").agg(first).select(F.col("first.document_key").alias("document_key"))
    keyed = docs.select(F.struct("*").alias("row"), document_key(id_column, text_column).alias("document_key"))
    return keyed.join(kept, "document_key", "left_semi").dropDuplicates(["document_key"]).select("row.*")
