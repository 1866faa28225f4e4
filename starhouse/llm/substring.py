"""Removal of passages that repeat across documents, exactly or nearly.

Two kinds of paragraph are compared.  Lines are banded by MinHash over five-word
shingles; lines that collide in a band are joined, and those whose exact Jaccard
similarity is high enough are clustered by connected components.  Passages are
also compared word by word, wherever lines begin: every run of MIN_WORDS words has
a short anchor chosen by its own words (the one with the smallest hash), and the runs
of anchors that several documents have are looked up.  Of each cluster
the occurrence in the smallest document stays.  Touching matches form one run, and
only its length decides whether it is long enough to go.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.components import connected_components
from starhouse.llm.staging import document_key, stage, staged_tables

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Lines from so many words on are compared.
MIN_LINE_WORDS = 10
#: Shorter runs of repeated text, such as headings and licence notes, may stay unless they are the whole document.
MIN_WORDS = 30
#: With 8 bands of 3 rows, 99.7 % of pairs at similarity 0.8 meet in a band, and more above.
BANDS, BAND_ROWS = 8, 3
#: Words of an anchor.
ANCHOR_WORDS = 10
#: Texts that are cut together; lines of small bands that are compared together, and lines of a large band in one block.
TOGETHER, BLOCK = 250, 1000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits matter."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run words[start:end], equal for equal runs wherever they are."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * np.cumprod(np.full(len(words), BASE)))])
    # Sums of equal runs differ by the power of BASE at their start, which is divided out.
    return _mix((sums[ends] - sums[starts]) * np.cumprod(np.full(len(words) + 1, INVERSE))[starts])


def _word_hashes(split: list[list[bytes]]) -> np.ndarray:
    return _mix(np.fromiter(map(zlib.crc32, chain.from_iterable(split)), np.uint64) + BASE)


def _split(text: str) -> list[list[bytes]]:
    """The words of each line, A-Z in lower case."""
    return [line.encode("utf-8", "replace").lower().split() for line in text.split("\n")]


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a text is compared by: its lines and its anchors, as columns, and the band hashes of the lines.

    Columns are the first word, words, words of the text, and a content hash.  Every
    run of MIN_WORDS words belongs to the anchor with the smallest hash inside it; an
    anchor's first word and words are the first words and number of its runs.
    """
    split = _split(text)
    sizes = np.array([len(x) for x in split])
    total = int(sizes.sum())
    lines, anchors, bands = np.empty((4, 0), np.int64), np.empty((4, 0), np.int64), np.empty((0, BANDS), np.int64)
    if total < MIN_LINE_WORDS:
        return lines, anchors, bands
    words = _word_hashes(split)
    first = np.cumsum(sizes) - sizes
    long_lines = np.flatnonzero(sizes >= MIN_LINE_WORDS)
    if len(long_lines):
        written = text.split("\n")
        at = np.arange(len(words) - SHINGLE_WORDS + 1)
        shingles = np.append(_run_hashes(words, at, at + SHINGLE_WORDS), np.uint64(2**64 - 1))
        edges = np.stack([first[long_lines], (first + sizes)[long_lines] - SHINGLE_WORDS + 1], axis=1).ravel()
        lows = np.stack([np.minimum.reduceat(shingles * m, edges)[::2] for m in MULTIPLIERS])
        rows = (lows.reshape(BANDS, BAND_ROWS, -1) * MULTIPLIERS[None, :BAND_ROWS, None]).sum(axis=1, dtype=np.uint64)
        bands = _mix(rows + np.arange(BANDS, dtype=np.uint64)[:, None]).T.view(np.int64)
        contents = np.array([xxhash.xxh64_intdigest(written[i].encode("utf-8", "replace"), 42) for i in long_lines], np.uint64).view(np.int64)
        lines = np.stack([first[long_lines], sizes[long_lines], np.full(len(long_lines), total), contents])
    if total >= MIN_WORDS:
        at = np.arange(total - ANCHOR_WORDS + 1)
        hashes = _run_hashes(words, at, at + ANCHOR_WORDS)
        windows = np.lib.stride_tricks.sliding_window_view(hashes, MIN_WORDS - ANCHOR_WORDS + 1)
        chosen, runs, n_runs = np.unique(windows.argmin(axis=1) + np.arange(len(windows)), return_index=True, return_counts=True)
        anchors = np.stack([runs, n_runs, np.full(len(chosen), total), hashes[chosen].view(np.int64)])
    return lines, anchors, bands


def _all_paragraphs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows of all lines and anchors; anchors have no bands."""
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(frame: pd.DataFrame, found: list[np.ndarray], bands: list) -> pd.DataFrame:
        of = np.repeat(np.arange(len(frame)), [x.shape[1] for x in found])
        start, n_words, total, content = np.concatenate(found, axis=1)
        ids = frame["id"].to_numpy(object)[of]
        key = frame["document_key"].to_numpy()[of]
        return pd.DataFrame({"id": ids, "document_key": key, "start": start, "n_words": n_words, "total": total, "content": content, "bands": bands or None})

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.assign(id=frame["id"].astype(object).where(frame["id"].notna(), None))
            for at in range(0, len(frame), TOGETHER):
                some = frame.iloc[at : at + TOGETHER]
                lines, anchors, bands = zip(*map(paragraphs, some["text"]))
                yield rows(some, lines, list(np.concatenate(bands)))
                yield rows(some, anchors, [])

    return _texts(docs, id_column, text_column).mapInPandas(
        cut, f"id {kind}, document_key long, start int, n_words int, total int, content long, bands array<long>"
    )


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), document_key(id_column, text_column).alias("document_key"), F.col(text_column).alias("text")
    )


def open_runs(first: np.ndarray, n_runs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """First words of the runs of some anchors that hold a word outside the given lines."""
    runs = np.sort(np.repeat(first, n_runs) + np.arange(n_runs.sum()) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs))
    edges = np.zeros(max(runs.max() + MIN_WORDS, (starts + sizes).max(initial=0)) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
    return runs[inside[runs + MIN_WORDS] - inside[runs] < MIN_WORDS]


def equal_runs(texts: DataFrame, anchors: DataFrame, lines: DataFrame) -> DataFrame:
    """Longest runs of words that a smaller document has too, with their place there.

    A run of MIN_WORDS words that two documents share has the same anchor in both, so
    looking up the runs of shared anchors misses none.  Runs inside ``lines``, which are
    known to repeat, are left out.
    """

    @F.pandas_udf("array<int>")
    def left_open(first: pd.Series, n_runs: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        none = np.empty(0, np.int64)
        return pd.Series([open_runs(a, b, none if s is None else s, none if s is None else n) for a, b, s, n in zip(first, n_runs, starts, sizes)])

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([_hashes_at(t, s).view(np.int64) for t, s in zip(texts, starts)])

    # Counted before they are shuffled, and joined without a fixed partitioning, so a very common anchor is spread over tasks.
    shared = anchors.groupBy("content").agg(F.min("document_key").alias("low"), F.max("document_key").alias("high")).where("low <> high")
    known = lines.groupBy("document_key").agg(F.collect_list(F.struct("start", "n_words")).alias("lines"))
    starts = left_open("runs.start", "runs.n_words", "lines.start", "lines.n_words").alias("starts")
    with staged_tables() as tables:
        marked = anchors.join(stage(shared.select("content"), "anchors"), "content").groupBy("document_key").agg(
            F.collect_set(F.struct("start", "n_words")).alias("runs")
        )
        wanted = stage(marked.join(known, "document_key", "left").select("document_key", starts).where(F.size("starts") > 0), "runs")
        tables.keep_last()
    found = texts.join(wanted, "document_key").select("id", "document_key", "starts", hashes("text", "starts").alias("contents"))
    places = found.select("id", "document_key", F.explode(F.arrays_zip("starts", "contents")).alias("run")).where("run.contents is not null").select(
        "id", "document_key", F.col("run.starts").alias("start"), F.col("run.contents").alias("cluster")
    )
    found = _kept_elsewhere(places.repartition("cluster")).repartition("document_key")
    side_by_side = ["document_key", "kept_key", "shift"]
    found = found.withColumns({"kept_key": F.col("kept.document_key"), "shift": F.col("kept.start") - F.col("start")})
    step = F.col("start") - F.dense_rank().over(Window.partitionBy(*side_by_side).orderBy("start"))
    return found.withColumn("step", step).groupBy(*side_by_side, "step").agg(
        F.first("id").alias("id"),
        F.min("start").alias("start"),
        (F.max("start") - F.min("start") + MIN_WORDS).alias("n_words"),
        F.lit(None).cast("int").alias("total"),
        F.min("kept").alias("kept"),
        F.min_by("cluster", "start").alias("cluster"),
    ).drop(*side_by_side[1:], "step")


def _hashes_at(text: str, starts: np.ndarray) -> np.ndarray:
    """Hashes of the runs of MIN_WORDS words from ``starts``, which are in order, that end in the text."""
    words = _word_hashes(_split(text))
    starts = starts[: np.searchsorted(starts, len(words) - MIN_WORDS, "right")]
    return _run_hashes(words, starts, starts + MIN_WORDS)


def _kept_elsewhere(places: DataFrame) -> DataFrame:
    """The places whose cluster also occurs in a smaller document, with the occurrence ``kept``."""
    keeps = places.groupBy("cluster").agg(
        F.min(F.struct("id", "document_key", "start")).alias("kept"),
        F.min("document_key").alias("low"),
        F.max("document_key").alias("high"),
    ).where("low <> high").select("cluster", "kept")
    return places.join(keeps, "cluster").where("document_key <> kept.document_key")


def _in_long_runs(matches: DataFrame) -> DataFrame:
    """The matches that, joined with those they touch, have MIN_WORDS words or are their whole document."""
    ordered = Window.partitionBy("document_key").orderBy("start", "n_words")
    end = F.col("start") + F.col("n_words")
    reached = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > F.col("reached"), F.lit(True)).cast("int")
    numbered = matches.withColumn("reached", reached).withColumn(
        "run", F.sum(begins).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    run = Window.partitionBy("document_key", "run")
    size = F.max(end).over(run) - F.min("start").over(run)
    return numbered.withColumn("size", size).withColumn("of", F.max("total").over(run)).where(
        (F.col("size") >= MIN_WORDS) | (F.col("size") == F.col("of"))
    )


def shingle_set(line: Column) -> Column:
    """Distinct hashes of the five-word shingles of a line, A-Z in lower case."""
    lower = F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), "")
    return F.transform(
        F.array(words),
        lambda w: F.array_distinct(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))),
                lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)),
            )
        ),
    )[0]


def similar_lines(docs: DataFrame, text_column: str, found: DataFrame) -> DataFrame:
    """(node, component) of lines, by content, that are linked by an exact similarity of 0.8 or more.

    Lines equal in every character are one node before any comparison.  In each
    band the members are compared with the smallest one, which keeps large groups
    of copies linear.  Members that this leaves in different components are then
    compared with one another in blocks, so no link of the band is lost.
    """
    lines = found.where("bands is not null").groupBy("content").agg(F.first("bands").alias("bands"))
    banded = lines.select("content", F.explode("bands").alias("band")).repartition("band")
    shared = banded.groupBy("band").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b")
    met = stage(banded.join(shared.select("band", "a"), "band"), "bands")
    needed = met.select(F.col("content")).distinct()
    lines = docs.select(F.explode(F.split(text_column, "\n")).alias("line")).select(F.xxhash64("line").alias("content"), "line")
    sets = stage(
        lines.dropDuplicates(["content"]).join(needed, "content", "left_semi").select("content", shingle_set(F.col("line")).alias("shingles")),
        "shingles",
    )
    to_first = _verified(met.select("a", F.col("content").alias("b")).where("a <> b").distinct(), sets)
    reached = connected_components(to_first)
    placed = met.join(reached, F.col("content") == F.col("node"), "left").select(
        "band", "content", F.coalesce("component", "content").alias("component")
    )
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = stage(placed.join(split.select("band"), "band").select("band", "content"), "undecided")
    return connected_components(to_first.unionByName(_linked_in_blocks(rest, sets)))


def _linked_in_blocks(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar lines of each band, without a row per pair.

    Small bands share a block and large ones are spread over several; every two
    blocks of a band meet in one task.  Only families of lines that resemble each
    other without being near duplicates need more than one block.
    """
    groups = max(1, rest.count() // TOGETHER)
    members = rest.select(F.pmod(F.xxhash64("band"), F.lit(groups)).alias("group"), "content").distinct()
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    own = F.pmod(F.xxhash64("content", F.lit(1)), "blocks")
    dealt = members.join(sizes, "group").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "content")
    return dealt.join(sets, "content").groupBy("group", "i", "j").applyInPandas(_links, "a long, b long")


def _links(block: pd.DataFrame) -> pd.DataFrame:
    """Each line of the block with the smallest line it is connected to by links of the block."""
    contents = block["content"].to_numpy()
    sizes = block["shingles"].map(len).to_numpy()
    row = np.repeat(np.arange(len(block)), sizes)
    _, column, seen = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True, return_counts=True)
    place = np.cumsum(seen > 1) - 1
    row, column = row[seen[column] > 1], place[column[seen[column] > 1]]
    common = np.zeros((len(block), len(block)), np.float32)
    for at in range(0, int(place[-1]) + 1, BLOCK):
        now = (column >= at) & (column < at + BLOCK)
        has = np.zeros((len(block), BLOCK), np.float32)
        has[row[now], column[now] - at] = 1
        common += has @ has.T
    linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common)
    lowest = contents
    while True:
        lower = np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(lower, lowest)
        if (lower == lowest).all():
            break
        lowest = lower
    moved = lowest != contents
    return pd.DataFrame({"a": lowest[moved], "b": contents[moved]})


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    a = sets.select(F.col("content").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("content").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = F.size("of_a") + F.size("of_b")
    return stage(pairs.join(a, "a").join(b, "b").where(common >= SIMILARITY * (both - common)).select("a", "b"), "links")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per passage to remove: where it is, and the document that keeps it.

    ``start`` and ``n_words`` count white-space separated words of the whole text.
    Rows equal in id and text are one document, so they lose nothing to each
    other; neither do repeats inside a document.  Passages may overlap.  NULL
    texts and those under MIN_LINE_WORDS words have none; NULL ids sort first.
    Other columns are not read.
    """
    with staged_tables() as tables:
        found = stage(_all_paragraphs(docs, id_column, text_column), "paragraphs")
        lines = found.where("bands is not null")
        with staged_tables() as steps:
            alike = similar_lines(docs, text_column, lines)
            places = lines.drop("bands").join(alike, F.col("content") == F.col("node"), "left").select(
                "id", "document_key", "start", "n_words", "total", F.coalesce("component", "content").alias("cluster")
            )
            near = stage(_kept_elsewhere(places), "repeated-lines")
            steps.keep_last()
        with staged_tables() as steps:
            equal = equal_runs(_texts(docs, id_column, text_column), found.where("bands is null"), near)
            tables.keep_last()  # the repeated lines; the runs to look up are in a table of their own
            equal = stage(equal, "equal-runs")  # here, so that its shuffles are gone before the result is used
            steps.keep_last()
    return _in_long_runs(near.unionByName(equal)).select(
        F.col("id").alias(id_column), "document_key", "start", "n_words",
        F.col("kept.id").alias("kept_" + id_column), F.col("kept.start").alias("kept_start"), "cluster",
    )


def without_words(text: str, starts: list[int], sizes: list[int]) -> str:
    """``text`` without the given runs of words and the white space after them."""
    words = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, size in sorted(zip(starts, sizes)):
        if start >= at:
            kept.append(text[words[at] if at else 0 : words[start]])
        at = max(at, start + size)
    return "".join(kept) + text[words[at] :]


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text; a document left without a word goes."""

    @F.pandas_udf("string")
    def trimmed(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([t if a is None else without_words(t, list(a), list(b)) for t, a, b in zip(texts, starts, sizes)], dtype=object)

    spans = repeated_passages(docs, id_column, text_column).groupBy("document_key").agg(
        F.collect_list(F.struct("start", "n_words")).alias("spans")
    )
    rows = docs.select(F.struct("*").alias("row"), document_key(id_column, text_column).alias("document_key"))
    cut = rows.join(spans, "document_key", "left").withColumn(
        "text", trimmed(F.col("row")[text_column], F.col("spans.start"), F.col("spans.n_words"))
    )
    return cut.where(F.col("spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns)
    )
