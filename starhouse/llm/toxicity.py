"""Toxicity scores of texts whose insults may be disguised.

Words are treated as a noisy channel's output: a digit or sign may stand for several
letters or for none, letters may be repeated, and words may be spelled out letter by
letter.  The most probable reading under the corpus' letter model is found by Viterbi
search for every word that can be read in more than one way.  The text is then scored
by the words and word beginnings, as written or restored, that set labelled toxic texts
apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.letters import CODE, trigram_model
from starhouse.llm.staging import stage

#: Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Log probabilities of the channel: a sign for a letter, a letter written again, a separator between letters.
SIGN, AGAIN, BETWEEN = math.log(0.2), math.log(0.3), math.log(0.5)
SEPARATORS = ".-_*"
#: Words that can be read in several ways: letters among digits and signs, or a letter written twice.
UNCLEAR = re.compile(r"(?=.*[a-z])(?=.*[^a-z]|.*([a-z])\1)[a-z0-9@$!|+(*.\-_]{3,}")
EDGES = ".,;:!?\"'()[]{}<>*#%&$|-_/"
#: What surrounds a word but never stands for its last letter.
AROUND = ".,;:!?\"'()[]{}<>#%&/-_*"
#: At most so many labelled texts of either class, chosen by a hash of the id, are learned from.
MAX_LABELLED = 5_000
#: A word or beginning counts only if this share of the toxic texts has it, so copies of one text teach nothing.
MIN_SHARE = 0.01
BEGINNINGS = (4, 5, 6)
REMEMBERED = 500_000


def restore(word: str, model: np.ndarray) -> str:
    """Most probable plain reading of a word in lower case."""
    # A state is the last two letters; readings are linked lists, so that long words take linear time.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for char in word:
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def reach(state: tuple[int, int], score: float, text: tuple | None) -> None:
            if state not in after or after[state][0] < score:
                after[state] = (score, text)

        letters = char if "a" <= char <= "z" else STANDS_FOR.get(char, "")
        cost = 0.0 if letters == char else SIGN
        for (a, b), (score, text) in best.items():
            for letter in letters:
                code = int(CODE[ord(letter)])
                reach((b, code), score + cost + float(model[a, b, code]), (text, letter))
                if code == b:
                    reach((a, b), score + cost + AGAIN, text)
            if char in SEPARATORS or not letters:
                reach((a, b), score + BETWEEN, text)
        best = after
    _, _, text = max((score + float(model[a, b, 0]), (a, b), text) for (a, b), (score, text) in best.items())
    found = []
    while text:
        text, letter = text
        found.append(letter)
    return "".join(reversed(found))


def plain_words(text: str, model: np.ndarray, memory: dict[str, tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Distinct words of the whole text in lower case, each as written and, where that differs, as restored."""
    words = text.lower().split()
    found = {_readings(w, model, memory) for w in set(words)}
    short = ((i, w.strip(EDGES)) for i, w in enumerate(words) if len(w) < 4)
    run: list[str] = []
    last = -1
    for i, letter in [*((i, w) for i, w in short if len(w) == 1), (-1, "")]:
        if run and i != last + 1:
            if len(run) > 3:
                found.add((restore("".join(run), model),))
            run = []
        run.append(letter)
        last = i
    return found


def _readings(word: str, model: np.ndarray, memory: dict[str, tuple[str, ...]]) -> tuple[str, ...]:
    known = memory.get(word)
    if known is None:
        if len(memory) >= REMEMBERED:
            memory.clear()
        plain, unclear = word.strip(EDGES), word.lstrip("\"'([{<").rstrip(AROUND)
        restored = restore(unclear, model) if UNCLEAR.fullmatch(unclear) else plain
        known = memory[word] = (plain,) if restored in ("", plain) else (plain, restored)
    return known


def traits(readings: tuple[str, ...]) -> Iterable[str]:
    """A word's readings and their beginnings, which catch its other forms."""
    for word in readings:
        yield word
        for n in BEGINNINGS:
            if len(word) >= n:
                yield word[:n] + "~"


def learn_lexicon(sample: DataFrame, model: np.ndarray, toxic: int, clean: int) -> dict[str, float]:
    """Log odds of the words and beginnings typical of toxic texts; ``sample`` has text and toxic, in so many rows of each class."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory: dict[str, tuple[str, ...]] = {}
        for frame in frames:
            for toxic, text in zip(frame["toxic"], frame["text"]):
                yield pd.DataFrame({"trait": sorted({t for w in plain_words(text, model, memory) for t in traits(w)})}).assign(toxic=toxic)

    hits = F.sum("toxic").alias("in_toxic")
    counts = sample.mapInPandas(found, "trait string, toxic int").groupBy("trait").agg(hits, F.count("*").alias("n"))
    typical = counts.where(F.col("in_toxic") > MIN_SHARE * toxic + 1).collect()
    odds = {r["trait"]: math.log((r["in_toxic"] + 0.5) / (toxic + 1)) - math.log((r["n"] - r["in_toxic"] + 0.5) / (clean + 1)) for r in typical}
    return {trait: value for trait, value in odds.items() if value > 1}


def with_evidence(docs: DataFrame, model: np.ndarray, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with ``strongest`` and ``second``, the log odds of the two most toxic words of the text."""

    @F.pandas_udf("strongest double, second double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory: dict[str, tuple[str, ...]] = {}
        value = lambda word: max((lexicon.get(t, 0.0) for t in traits(word)), default=0.0)
        for texts in batches:
            top = [sorted([0.0, 0.0, *filter(None, map(value, plain_words(t or "", model, memory)))])[-2:] for t in texts]
            yield pd.DataFrame({"strongest": [t[1] for t in top], "second": [t[0] for t in top]})

    return docs.withColumn("evidence", evidence("text")).select("*", "evidence.*").drop("evidence")


def score(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, predicted) for every row of ``docs``, learned from ``labels`` (id, toxic).

    The caller decides which labels may be learned from.  NULL texts score as
    empty ones; rows with NULL ids or repeated ids are scored like any other.
    Equal texts count as toxic if one of them is labelled so.  Unless texts of both
    classes are labelled, every score is the share of toxic labels, or 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    model = trigram_model(texts.select("text"))
    known = labels.where("toxic in (0, 1)").select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    of_class = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id")).limit(MAX_LABELLED)
    chosen = of_class(0).unionByName(of_class(1))
    sample = stage(texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return texts.select(F.col("id").alias(id_column), F.lit(float(share)).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))
    lexicon = learn_lexicon(sample, model, size[1], size[0])
    columns = VectorAssembler(inputCols=["strongest", "second"], outputCol="features")
    balance = F.when(F.col("toxic") == 1, share).otherwise(1 - share)
    seen = columns.transform(with_evidence(sample, model, lexicon).withColumn("weight", balance))
    curve = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=0.001).fit(seen)
    scored = curve.transform(columns.transform(with_evidence(texts, model, lexicon)))
    probability = vector_to_array("probability")[1]
    return scored.select(F.col("id").alias(id_column), probability.alias("score"), (probability >= 0.5).cast("int").alias("predicted"))
