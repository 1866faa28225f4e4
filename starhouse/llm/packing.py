"""Packing documents into fixed-length training sequences, shortest pack first.

Only the histogram of piece lengths reaches the Spark driver, at most one row per
possible length.  Lengths are placed there from longest to shortest, each into
the emptiest packs that have room; equal packs are held as one pattern with a
count.  Pieces then find their place in the patterns by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm import tokens
from starhouse.llm.staging import stage

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Pieces of one length are ranked in groups of about this many rows.
RANKED_TOGETHER = 250_000


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Encode, cut and pack ``docs``: one row per piece with its sequence and offset there.

    A document's ids are followed by ``end_id``.  Longer documents are cut every
    ``capacity`` ids; shorter ones stay whole.  NULL text counts as empty (one
    id); repeated rows are packed each; an empty table gives no rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokens.load(tokenizer_dir)
        end = end_id.to_bytes(4, "little")
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["id"].astype(object), frame["text"]):
                ids = bpe.encode(text).astype("<u4").tobytes() + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            out = pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.assign(id=out["id"].astype(object).where(out["id"].notna(), None))

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    pieces = stage(
        texts.mapInPandas(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"), "pieces"
    )
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        slot_table(place(histogram, capacity)),
        "length long, first long, last long, copies long, slot_offset long, sequence long",
    )
    at = F.col("rank") - F.col("first")
    return (
        _ranked(pieces, sum(histogram.values()))
        .join(F.broadcast(slots), "length")
        .where("rank between first and last")
        .select(
            F.col("id").alias(id_column),
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            (F.col("sequence") + F.floor(at / F.col("copies"))).cast("long").alias("sequence_id"),
            (F.col("slot_offset") + at % F.col("copies") * F.col("length")).alias("offset"),
        )
    )


def place(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Packing patterns as (number of packs, lengths in a pack) for a histogram of lengths.

    Placing a length splits at most one pattern and opens at most two, so there
    are at most three patterns for each distinct length.
    """
    by_room: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                # New packs take as many of the length as fit; the last one takes the rest.
                fit = min(capacity // length, left)
                by_room.setdefault(capacity - fit * length, []).append((left // fit, [length] * fit))
                left %= fit
                continue
            packs, lengths = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            used = min(packs, left)
            if packs > used:
                by_room.setdefault(room, []).append((packs - used, lengths))
            by_room.setdefault(room - length, []).append((used, [*lengths, length]))
            left -= used
    return [pattern for same_room in by_room.values() for pattern in same_room]


def slot_table(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each pattern and length in it: the ranks it takes, and where those pieces go.

    A pack of ``capacity`` tokens holds few distinct lengths (under the root of
    twice the capacity), which bounds the table whatever the number of documents.
    """
    rows, taken, sequence = [], dict.fromkeys({x for _, lengths in patterns for x in lengths}, 0), 0
    for packs, lengths in patterns:
        offset = 0
        for length in dict.fromkeys(lengths):
            copies = lengths.count(length)
            first = taken[length]
            taken[length] += packs * copies
            rows.append((length, first, taken[length] - 1, copies, offset, sequence))
            offset += copies * length
        sequence += packs
    return rows


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0 without one task per length."""
    groups = max(1, total // RANKED_TOGETHER)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))
    sizes = pieces.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("id", "start"))
    return pieces.withColumn("within", within).join(starts, ["length", "group"]).withColumn("rank", F.col("ahead") + F.col("within") - 1)
