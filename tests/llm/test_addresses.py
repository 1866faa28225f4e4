"""Address rules against matching each rule by itself, on made-up addresses."""

import fnmatch
import random

from starhouse.llm import addresses


def test_globs_equal_fnmatch():
    rng = random.Random(2)
    globs = ["".join(rng.choices("ab?*é", k=rng.randint(0, 9))) for _ in range(120)]
    texts = ["".join(rng.choices("abé😀", k=rng.randint(0, 12))) for _ in range(300)] + ["", "a" * 3000]
    fits = addresses.Globs(globs).fits(texts)
    assert fits.tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]
    assert addresses.Globs(globs).fits([]).shape == (0, 120)


def slow_verdict(url):
    before, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None, "allow"
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    best = None
    for verdict, rule in addresses.RULES:
        rule_host, _, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            best = max(best or (0,), (len(rule), rule, verdict))
    if best:
        return host, path, best[1], best[2]
    bad = any(w.strip("*") in host + "#" + path for w in addresses.UNWANTED)
    return host, path, None, "block" if bad else "allow"


def test_verdicts(spark):
    hosts = ["net", "a.net", "Example.NET", "www.example.net", "badexample.net", "x.example.com", "example.com", "b.org", "org", "a.com", "", "cheap-pills.com", "É.net"]
    paths = ["", "/", "/en", "/en/", "/en/1.net/", "/de/x?y=/fr/", "/fr/#top", "?/en/", "#/en/", "/x.net/", "/a\nb", "//", "/de/://c.net/"]
    urls = [s + h + p for s in ("http://", "://", "mailto:") for h in hosts for p in paths] + [None, "", "http://a.net/" + "x" * 50_000]
    rows = [(i, u, "other", None) for i, u in enumerate(urls)] + [(0, urls[0], "other", None), (None, "http://a.net/", None, None)]
    schema = "page_id long, url string, host string, verdict string"
    found = addresses.judge_addresses(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:] == slow_verdict("http://a.net/" if r.page_id is None else urls[r.page_id])
    assert addresses.judge_addresses(spark.createDataFrame([], schema)).count() == 0
    assert addresses.judge_addresses(spark.createDataFrame(rows, schema), rules=[], unwanted=[]).where("verdict = 'allow'").count() == len(rows)
