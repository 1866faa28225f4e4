"""Allow and block rules for web addresses, all matched in one pass over each address.

Every rule is a glob over the canonical address.  The characters of all globs share
one row of bits, spread over as many 64-bit words as they need (Shift-And): reading
a character moves every rule that expects it one bit on, so the work for an address
does not depend on which rules it fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (verdict, host and path): a rule fits the host with all its subdomains, and every path that starts as its own does.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Globs over a host and path for addresses that no rule fits: these are blocked, all others allowed.
UNWANTED = ("*casino*", "*cheap-pills*", "*payday-loan*", "*viagra*")
#: Stands between host and path, and can be in neither.
EDGE = "#"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Globs:
    """Globs that must each fit a whole text: ``*`` stands for any characters, ``?`` for one."""

    def __init__(self, globs: Sequence[str]):
        bits, loops, starts, self.ends = [], [], [], []
        for glob in globs:
            starts.append(len(bits))
            bits.append(None)
            for c in glob:
                if c == "*":
                    loops.append(len(bits) - 1)
                else:
                    bits.append(c)
            self.ends.append(len(bits) - 1)
        self.alphabet = np.array(sorted({ord(c) for c in bits if c and c != "?"}), np.uint32)
        words = len(bits) // 64 + 1
        self.start, self.loop = _mask(starts, words), _mask(loops, words)
        self.moves = np.zeros((len(self.alphabet) + 1, words), np.uint64)
        for row, c in enumerate([*map(chr, self.alphabet), None]):
            self.moves[row] = _mask([i for i, b in enumerate(bits) if b == "?" or (b and b == c)], words)

    def fits(self, texts: Sequence[str]) -> np.ndarray:
        """fits[t, g]: whether glob g fits text t."""
        sizes = np.array([len(t) for t in texts], np.int64)
        # Longest first, so those still being read are always the first rows.
        order = np.argsort(-sizes, kind="stable")
        first = np.cumsum(sizes) - sizes
        read = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        place = np.searchsorted(self.alphabet, read)
        known = place < len(self.alphabet)
        known[known] = self.alphabet[place[known]] == read[known]
        place[~known] = len(self.alphabet)
        state = np.tile(self.start, (len(texts), 1))
        left = len(texts)
        for at in range(int(sizes.max(initial=0))):
            while sizes[order[left - 1]] <= at:
                left -= 1
            now = state[:left]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:left] = (moved & self.moves[place[first[order[:left]] + at]]) | (now & self.loop)
        ends = np.array(self.ends, np.int64)
        found = np.empty((len(texts), len(ends)), bool)
        found[order] = (state[:, ends // 64] >> (ends % 64).astype(np.uint64)) & np.uint64(1)
        return found


def _mask(bits: Sequence[int], words: int) -> np.ndarray:
    mask = np.zeros(words, np.uint64)
    for bit in bits:
        mask[bit // 64] |= np.uint64(1 << bit % 64)
    return mask


def judge_addresses(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: Sequence[tuple[str, str]] = RULES,
    unwanted: Sequence[str] = UNWANTED,
) -> DataFrame:
    """(``id_column``, host, path, rule, verdict) for every row of ``pages``.

    The host follows the first ``://``, A-Z in lower case, and ends before ``/``,
    ``?`` or ``#``; the path goes on from there to ``?`` or ``#``.  The longest rule
    that fits decides, of equally long ones the first given.  Where none fits,
    ``rule`` is NULL and the ``unwanted`` globs decide.  A NULL address, or one
    without ``://``, has an empty host and path.  Repeated rows and ids keep a row
    each; other columns are not read.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule[1]))
    globs = ["*." + rule.replace("/", EDGE + "/", 1) + "*" for _, rule in ranked] + list(unwanted)

    @F.pandas_udf("rule string, verdict string")
    def judged(addresses: pd.Series) -> pd.DataFrame:
        fits = matcher.fits(addresses.tolist())
        by_rule = fits[:, : len(ranked)]
        rule = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1) if ranked else 0, len(ranked))
        otherwise = np.where(fits[:, len(ranked) :].any(axis=1), "block", "allow")
        names, verdicts = np.array([r for _, r in ranked] + [None], object), np.array([v for v, _ in ranked] + [None], object)
        return pd.DataFrame({"rule": names[rule], "verdict": np.where(rule < len(ranked), verdicts[rule], otherwise)})

    matcher = Globs(globs)
    parts = [F.coalesce(F.regexp_extract(url_column, ADDRESS, i), F.lit("")) for i in (1, 2)]
    host = F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = pages.select(F.col(id_column).alias("id"), host.alias("host"), parts[1].alias("path"))
    found = found.withColumn("judged", judged(F.concat(F.lit("."), "host", F.lit(EDGE), "path")))
    return found.select(F.col("id").alias(id_column), "host", "path", "judged.rule", "judged.verdict")
