"""Document quality by weak supervision: many rough rules, one learned verdict.

Every rule votes good, votes bad or abstains.  Expectation-maximisation over the
counts of vote patterns estimates how often each rule is right; a document is
kept when the posterior probability that it is good is at least one half.
Everything is a Spark SQL expression; the driver holds only the rules' accuracies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.staging import document_key, stage

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
ROUNDS = 20
#: A vote: bad, no opinion, good.
BALLOTS = (-1, 0, 1)


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``share`` exceeds ``bad``, good up to ``good`` if that is given, and else abstains."""

    name: str
    share: str
    bad: float
    good: float | None = None


#: Every defect is seen by two rules or more: agreement is what tells a bad class from a rule's own noise.
RULES = [
    Rule("symbols", "n_symbols / word_chars", 0.05),
    Rule("marked_words", "n_symbol_runs / n_words", 0.25),
    Rule("letters", "1 - n_letters / word_chars", 0.15, 0.08),
    Rule("capitals", "n_capitals / word_chars", 0.3),
    Rule("exclamations", "n_shouts / n_words", 0.2),
    Rule("repeated_lines", "n_dup_lines / n_words", 0.02),
    Rule("repeated_words", "n_repeat_words / n_words", 0.1, 0.02),
]


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, whatever the number of uses."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text.

    Windows are compared by 64-bit hashes.  Texts without a repeat, found by a
    hash set, are done then; in others the windows are sorted by hash, and
    overlapping ones count each word once.
    """
    following = range(1, WINDOW_WORDS)
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in following)))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda o, i, x: F.coalesce(F.get(o, i)["h"] == x["h"], F.lit(False))
        twice = _let(order, lambda o: F.filter(o, lambda x, i: same(o, i - 1, x) | same(o, i + 1, x)))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return _let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def with_features(docs: DataFrame, text_column: str, keep: list[str]) -> DataFrame:
    """Counts over every whole text beside the columns ``keep``; NULL text has no words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    matching = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    of_words = _let(
        F.array_remove(F.split(text, SPACES), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return docs.select(
        *keep,
        of_words.alias("of_words"),
        matching(f"[{SYMBOLS}]+").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]+")).cast("long").alias("n_symbol_runs"),
        matching(r"\p{L}+").alias("n_letters"),
        matching(r"\p{Lu}+").alias("n_capitals"),
        matching("!+").alias("n_shouts"),
    ).select(
        *keep, "of_words.*", "n_symbols", "n_dup_lines", "n_symbol_runs", "n_letters", "n_capitals", "n_shouts"
    )


def base_failed() -> Column:
    """Texts that are too short or mostly repeat themselves fail without a vote."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 for no opinion."""
    share = F.expr(rule.share)
    bad = F.when(share > rule.bad, -1)
    return (bad if rule.good is None else bad.when(share <= rule.good, 1)).otherwise(0)


@dataclass(frozen=True)
class Model:
    """Share of good documents, and per rule how often it votes each way on good and on bad ones."""

    prior: float
    on_good: tuple[dict[int, float], ...]
    on_bad: tuple[dict[int, float], ...]

    def weights(self) -> list[dict[int, float]]:
        """Log odds that each rule's ballots add for good."""
        return [{b: math.log(good[b] / bad[b]) for b in BALLOTS} for good, bad in zip(self.on_good, self.on_bad)]

    def posterior(self) -> Column:
        """Probability that a document with the column ``votes`` is good."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for i, weight in enumerate(self.weights()):
            ballot = F.col("votes")[i]
            odds += F.when(ballot == -1, weight[-1]).when(ballot == 1, weight[1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-odds))


#: Where estimation starts: rules rarely blame good documents and each catches some of the bad ones.
START = Model(0.9, ({-1: 0.02, 0: 0.49, 1: 0.49},) * len(RULES), ({-1: 0.4, 0: 0.4, 1: 0.2},) * len(RULES))


def fit(votes: DataFrame, rounds: int = ROUNDS) -> Model:
    """Estimate the model from the column ``votes`` of all documents, without labels.

    Spark counts the vote patterns over all documents; there are at most three to
    the number of rules, so the rounds run over that short list of counts.
    """
    patterns = [(row["votes"], row["count"]) for row in votes.groupBy("votes").count().collect()]
    model = START
    for _ in range(rounds):
        model = _improved(model, patterns)
    return model


def _improved(model: Model, patterns: list[tuple[list[int], int]]) -> Model:
    """One round: share out every pattern between good and bad, then count how each rule votes on either.

    A rule never counts as likelier to blame good documents than bad ones.
    """
    weights, odds = model.weights(), math.log(model.prior / (1 - model.prior))
    good, bad = ([dict.fromkeys(BALLOTS, 1.0) for _ in RULES] for _ in range(2))
    n_good = n_bad = 1.0
    for votes, count in patterns:
        p = 1 / (1 + math.exp(-odds - sum(w[v] for w, v in zip(weights, votes))))
        n_good, n_bad = n_good + count * p, n_bad + count * (1 - p)
        for i, ballot in enumerate(votes):
            good[i][ballot] += count * p
            bad[i][ballot] += count * (1 - p)
    rate = lambda counts: {b: n / sum(counts.values()) for b, n in counts.items()}
    on_good, on_bad = tuple(map(rate, good)), tuple(map(rate, bad))
    for g, b in zip(on_good, on_bad):
        b[-1] = max(b[-1], g[-1])
    return Model(n_good / (n_good + n_bad), on_good, on_bad)


def judge(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all but the text), counts, votes, ``base_failed``, ``quality`` and ``kept``.

    Texts without a word, NULL included, fail.  Repeated rows get equal verdicts
    and each stays a row; an empty table gives an empty result.
    """
    keep = [c for c in docs.columns if c != text_column] if keep is None else keep
    counted = with_features(docs, text_column, keep).withColumn("base_failed", base_failed())
    counted = stage(counted.withColumn("votes", F.when(~F.col("base_failed"), F.array(*map(vote, RULES)))), "quality")
    model = fit(counted.where(~F.col("base_failed")))
    quality = F.when(F.col("base_failed"), 0.0).otherwise(model.posterior())
    return counted.withColumn("quality", quality).withColumn("kept", F.col("quality") >= 0.5)


def keep_good(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with the columns they came with.

    Verdicts are stored beside the rows' keys only, so no second copy of the texts is kept.
    """
    keyed = docs.select(F.struct("*").alias("row"), document_key(id_column, text_column).alias("document_key"))
    judged = judge(keyed.select("document_key", F.col("row")[text_column].alias("text")))
    return keyed.join(judged.where(~F.col("kept")), "document_key", "left_anti").select("row.*")
