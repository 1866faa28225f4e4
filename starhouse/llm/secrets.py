"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Patterns find every string that might be a key, password or token.  The forest
looks at its length, how its characters follow one another, how much of it the
corpus uses as words, path-like surroundings and the words beside it.  It is
trained on labelled findings.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.letters import codes, plain_vocabulary, trigram_model
from starhouse.llm.staging import document_key, stage

#: Runs of key characters with a digit, or values assigned to a name.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{12,}={0,2}|(?<=[=:]\s\")[^\s\"]{8,}|(?<=[=:])[^\s\"=:/]{8,}")
#: Every candidate holds a digit or follows one of these signs, so texts without them, which are most, need no further search.
NEEDED = re.compile(r"[0-9=:]")
#: Names that a secret is assigned to, and key formats of well-known services.
NAME = r"(?i:passw(?:or)?d|secret|token|api[_-]?key|access[_-]?key|credential)s?[\"']?\s*[=:]\s*"
NAMED = re.compile(NAME + r"[\"']?$")
ISSUED = re.compile(r"AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z\-]{10,}|sk_live_[0-9A-Za-z]{16,}")
#: Any value after such a name: in either quote, or up to the next space without the sentence's punctuation.
ASSIGNED = re.compile(NAME + r"(?:\"((?:\\.|[^\"\\\n])+)\"|'((?:\\.|[^'\\\n])+)'|[\"']?([^\s\"']\S*?)(?=[\"'.,;)}\]]*(?:\s|$)))")
#: A value after a name is certain to be a secret from this length on; the forest judges shorter ones.
CERTAIN_LENGTH = 8
FEATURES = [
    "length", "digits", "upper", "changes", "entropy", "letter_odds", "covered",
    "path", "assigned", "quoted", "before_length", "before_names_secret", "after_is_word",
]
#: At most so many labelled findings of either class train the forest.
MAX_LABELLED = 20_000
#: Features that tell of a name before the value.
NAMING = ["assigned", "quoted", "before_names_secret"]
REPLACEMENT = "<secret>"


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def possible(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate; a value after a secret's name is one candidate as a whole."""
    if not NEEDED.search(text):
        return []
    named = [m.span(m.lastindex) for m in ASSIGNED.finditer(text)] if "=" in text or ":" in text else []
    spans = sorted(named)
    starts = [start for start, _ in spans]
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end()) - 1
        if before < 0 or spans[before][1] <= m.start():
            named.append(m.span())
    return sorted(named)


def describe(text: str, start: int, end: int, model) -> list[float]:
    """Values of FEATURES for the candidate text[start:end], not yet covered by any word."""
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    n = len(value)
    c = codes(f" {value} ")
    beside = re.split(r"[\s\"'=:]+", before.rstrip(" \"'=:"))[-1].lower()
    return [
        float(n),
        sum(map(str.isdigit, value)) / n,
        sum(map(str.isupper, value)) / n,
        sum(_kind(a) != _kind(b) for a, b in zip(value, value[1:])) / n,
        -sum(k / n * math.log2(k / n) for k in Counter(value).values()),
        float(model[c[:-2], c[1:-1], c[2:]].mean()),
        0.0,
        float("/" in value or before.endswith(("/", "\\", "."))),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(before.endswith(("\"", "'"))),
        float(len(beside)),
        float(bool(NAMED.search(before))),
        float(bool(re.match(r"[\"']?\s+[^\W\d]+", after))),
    ]


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every possible secret: id, document_key, start, length, its features, and ``certain``.

    ``certain`` is 1 for formats that only issued keys and named assignments
    of no plain word have, 0 for plain numbers and for values made of words of the corpus, and
    NULL where a format says nothing.
    """
    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), document_key(id_column, text_column).alias("document_key"), F.col(text_column).alias("text")
    )
    model = trigram_model(texts.select("text"))
    kind = docs.schema[id_column].dataType.simpleString()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, key, text in zip(frame["id"].astype(object), frame["document_key"], frame["text"]):
                for start, end in possible(text):
                    value = text[start:end]
                    runs = [r.lower() for r in re.findall(r"[A-Za-z]{3,}", value)]
                    named = bool(NAMED.search(text[max(0, start - 40) : start]))
                    # Its own form makes it certain: 1, unless it may be a plain word: 2.
                    form = 1 if ISSUED.fullmatch(value) else (2 if value.isalpha() else 1) if named and len(value) >= CERTAIN_LENGTH else 0
                    rows.append((doc_id, key, start, end - start, describe(text, start, end, model), runs, named, value.isdigit(), form))
            out = pd.DataFrame(rows, columns=["id", "document_key", "start", "length", "features", "runs", "named", "number", "form"])
            yield out.astype({"id": object}).assign(id=out["id"].astype(object).where(out["id"].notna(), None))

    described = texts.mapInPandas(
        scan,
        f"id {kind}, document_key long, start int, length int, features array<double>, runs array<string>, named boolean, number boolean, form int",
    )
    described = stage(described.withColumn("row", F.monotonically_increasing_id()), "described")
    runs = described.select("row", F.explode("runs").alias("word"))
    # Only words that stand in a candidate are needed, so the corpus' vocabulary itself is never sent around.
    words = stage(plain_vocabulary(texts.select("text")).join(runs.select("word").distinct(), "word", "left_semi"), "words")
    covered = runs.join(words, "word").groupBy("row").agg(F.sum(F.length("word")).alias("letters"))
    covered = described.join(covered, "row", "left").withColumn("covered", F.coalesce(F.col("letters") / F.col("length"), F.lit(0.0)))
    wordlike = F.col("covered") > 0.6
    certain = F.when((F.col("form") == 1) | (F.col("form") == 2) & ~wordlike, 1).when(~F.col("named") & (F.col("number") | wordlike), 0)
    at = FEATURES.index("covered")
    features = F.transform("features", lambda x, i: F.when(i == at, F.col("covered")).otherwise(x))
    return covered.select(F.col("id").alias(id_column), "document_key", "start", "length", features.alias("features"), certain.alias("certain"))


def _without_names(known: DataFrame) -> DataFrame:
    """Labelled findings as they would look with no name before them.

    Most certain secrets are certain by their name; these copies teach the forest
    to know keys by their characters too.  Short or word-like passwords are left out,
    since only their name gives them away.
    """
    at = lambda name: F.col("features")[FEATURES.index(name)]
    hidden = F.array(*(F.lit(0.0) if name in NAMING else at(name) for name in FEATURES))
    return known.where((F.col("label") == 0) | ((at("length") >= 16) & (at("covered") < 0.3))).select(hidden.alias("features"), "label")


def find_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", labelled: DataFrame | None = None
) -> DataFrame:
    """Candidates that the forest takes for secrets: id, document_key, start, length and ``probability``.

    ``labelled`` holds reviewed findings (features, label 1 or 0); without it the
    candidates whose format leaves no doubt are the labels.  If only one class is
    labelled there is nothing to tell apart and the certain secrets are returned.
    NULL texts have no candidates; repeated rows are reported each.
    """
    found = stage(candidates(docs, id_column, text_column), "candidates")
    known = found.select("features", F.col("certain").alias("label")) if labelled is None else labelled.select("features", "label")
    if labelled is None:
        known = known.unionByName(_without_names(known))
    sample = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("features")).limit(MAX_LABELLED)
        sample = part if sample is None else sample.unionByName(part)
    sample = stage(sample, "labelled")
    columns = [id_column, "document_key", "start", "length"]
    if sample.select("label").distinct().count() < 2:
        return found.where("certain = 1").select(*columns, F.lit(1.0).alias("probability"))
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=30, maxDepth=8, seed=1)
    fitted = forest.fit(sample.withColumn("vector", array_to_vector("features")))
    judged = fitted.transform(found.withColumn("vector", array_to_vector("features")))
    return judged.withColumn("chance", vector_to_array("probability")[1]).where("chance >= 0.5").select(
        *columns, F.col("chance").alias("probability")
    )


def redact_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by a placeholder; no row goes."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, places: pd.Series, sizes: pd.Series) -> pd.Series:
        def one(text, starts, lengths):
            for start, length in sorted(zip(starts, lengths), reverse=True) if starts is not None else ():
                text = text[:start] + REPLACEMENT + text[start + length :]
            return text

        return pd.Series([one(*x) for x in zip(texts, places, sizes)], dtype=object)

    spans = find_secrets(docs, id_column, text_column).groupBy("document_key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans")
    )
    rows = docs.select(F.struct("*").alias("row"), document_key(id_column, text_column).alias("document_key"))
    text = redacted(F.col("row")[text_column], F.col("spans.start"), F.col("spans.length"))
    joined = rows.join(spans, "document_key", "left").withColumn("text", text)
    return joined.select(*(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
