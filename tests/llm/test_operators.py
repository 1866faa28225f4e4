"""The training-data operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starhouse.llm.staging import stage, staged_tables
from starhouse.llm import bpe, components, neighbours, packing, pages, quality, queries, secrets, simhash, substring, toxicity, warc

RNG = random.Random(3)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def prose(n: int) -> str:
    """Made-up words, a full stop now and then."""
    words = ["".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 4))) + ("." if RNG.random() < 0.1 else "") for _ in range(n)]
    return " ".join(words)


PASSAGE = prose(60)
TEXTS = [prose(RNG.randint(20, 200)) for _ in range(40)]
TEXTS += [TEXTS[0], TEXTS[1] + " end", prose(40) + " " + PASSAGE + " " + prose(40), prose(30) + "\n" + PASSAGE + prose(20)]
TEXTS += [None, "", " \n\t", "one", "a b", "don't  stop\n\n <|endoftext|> 12 日本 é" * 3, "x" * 5000]
DOC = "doc_id long, text string, document_key string"


@pytest.fixture(scope="module")
def docs(spark):
    """Every text, with a repeated row, a NULL id and a column whose name an operator uses itself."""
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "other"), (None, "no id here", None)]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100}


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = bpe.encode(docs, "doc_id", "text", leaf_chars=100).withColumn("back", bpe.decode(F.col("token_ids"))).collect()
    assert len(found) == docs.count()
    for r in found:
        text = (TEXTS[r.doc_id] if r.doc_id is not None else "no id here") or ""
        assert r.token_ids == library.encode(text, add_special_tokens=False).ids and r.back == text


def test_large_batches_are_encoded_a_few_texts_at_a_time():
    batch = pa.RecordBatch.from_pydict({"id": range(1000), "text": ["a"] * 1000})
    parts = list(bpe.few_at_a_time(batch))
    assert max(p.num_rows for p in parts) <= 256 and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))


def test_round_trip_digests(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = {r.doc_id: r.token_ids for r in bpe.encode(spark.read.parquet(f"{tmp_path}/documents.parquet"), "doc_id", "text").collect()}
    for r in queries.bpe_round_trip(spark, str(tmp_path)).collect():
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids[r.doc_id])), TEXTS[r.doc_id] or "")]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids[r.doc_id]), *digests]


def test_packing_places_every_id_once(docs, empty):
    found = packing.pack_documents(docs, capacity=64).collect()
    taken = {}
    for r in found:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in taken.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and sum(n for _, n in spans) <= 64
    assert sum(r.length for r in found) == sum(r.doc_tokens for r in found if r.start == 0)
    assert packing.pack_documents(empty).count() == 0


def slow_fingerprint(text: str) -> int:
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_equal_brute_force(docs, empty):
    prints = [slow_fingerprint(t or "") for t in TEXTS]
    groups = list(range(len(TEXTS)))
    for _ in prints:
        groups = [min(groups[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))]
    for r in simhash.near_duplicates(docs).where("doc_id is not null").collect():
        assert r.fingerprint % 2**64 == prints[r.doc_id] and r.component_id == groups[r.doc_id]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id is not null").count() == len(set(groups))
    assert simhash.near_duplicates(empty).count() == 0


def test_ball_hashing_finds_all_pairs_within_the_radius(spark):
    base = RNG.getrandbits(63)
    values = sorted({base ^ sum(1 << b for b in RNG.sample(range(63), k)) for k in (0, 1, 2, 3, 4) for _ in range(12)})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for bits in (1, 2, 3):
        near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits]
        want = components.connected_components(spark.createDataFrame(near, "a long, b long"))
        got = components.connected_components(simhash.linked_fingerprints(frame, bits))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_repeated_passage_inside_lines_is_found_and_cut(docs, empty):
    found = substring.repeated_passages(docs).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found if r.doc_id in (42, 43)} == {(43, 42)}
    assert {r.doc_id for r in found} <= {0, 1, 40, 41, 43}
    kept = {r.doc_id: r.text for r in substring.drop_repeated_passages(docs).collect()}
    assert PASSAGE in kept[42] and PASSAGE not in kept[43] and 40 not in kept and kept[5] == TEXTS[5]
    assert substring.repeated_passages(empty).count() == 0


def test_near_equal_lines_are_linked(spark):
    words = prose(80).split()
    rows = [(i, " ".join(words[:k] + ["changed"] + words[k + 1 :]), None) for i, k in enumerate((3, 40, 77))]
    found = substring.repeated_passages(spark.createDataFrame(rows, DOC)).where("n_words = 80").collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(1, 0), (2, 0)}


def test_short_lines_repeat_as_one_passage(spark):
    """A passage of short lines, one of them edited, goes; a lone short line stays, unless it is the whole document."""
    lines = [prose(20) for _ in range(4)]
    edited = [*lines[:3], lines[3].rsplit(" ", 1)[0] + " edited"]
    note, short = prose(15), prose(12)
    texts = ["\n".join([prose(30), *lines]), "\n".join([*edited, prose(30)]), prose(40) + "\n" + note, note + "\n" + prose(40), short, short]
    kept = {r.doc_id: r.text for r in substring.drop_repeated_passages(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOC)).collect()}
    assert kept == {0: texts[0], 1: texts[1].split("\n")[-1], 2: texts[2], 3: texts[3], 4: short}


def test_repeated_passages_go_from_their_first_word_to_their_last(spark):
    passages = [prose(n) for n in range(30, 70)]
    rows = [(i, f"{prose(25)} first {p} first {prose(25)}", None) for i, p in enumerate(passages)]
    around = [(f"{prose(25)} second", f"second {prose(25)}") for _ in passages]
    rows += [(100 + i, f"{a} {p} {b}", None) for i, (p, (a, b)) in enumerate(zip(passages, around))]
    kept = {r.doc_id: r.text for r in substring.drop_repeated_passages(spark.createDataFrame(rows, DOC)).collect()}
    assert kept == {i: t for i, t, _ in rows[:40]} | {100 + i: f"{a} {b}" for i, (a, b) in enumerate(around)}


def test_quality_counts_and_verdict(spark, docs, empty):
    junk = [(100 + i, " ".join(w + "%%%" for w in prose(60).split()), "junk") for i in range(10)]
    found = quality.judge(docs.unionByName(spark.createDataFrame([*junk, (200, "a b c d e " * 9, "x")], DOC)), keep=["doc_id"]).collect()
    texts = dict(enumerate(TEXTS)) | {i: t for i, t, _ in junk} | {200: "a b c d e " * 9, None: "no id here"}
    for r in found:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if w in twice for k in range(5)})
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.kept == (10 <= len(words) and r.doc_id < 100 and r.doc_id not in (49,)) or r.doc_id == 49
    assert quality.keep_good(docs).columns == docs.columns and quality.judge(empty).count() == 0


def test_nearest_recall(spark):
    points = np.random.default_rng(1).normal(size=(600, 12))
    points[5] = points[4]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [1.0] * 3)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 10 = 0"), k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 600, 10):
        scores = points @ points[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:10]
        assert sorted(found[q]) == list(range(1, 11)) and all(abs(s - scores[i]) < 1e-9 for i, s in found[q].values())
        hits += len({i for i, _ in found[q].values()} & {i for _, i in best})
    assert hits / 600 >= 0.95 and not set(found) & {1000}


@pytest.mark.parametrize("spread", [0.0, 0.1, 0.7])
def test_nearest_recall_over_shards_and_uneven_lengths(spark, monkeypatch, spread):
    """64-dimensional vectors without clusters, their lengths varying up to tenfold and more, in several shards."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 60)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4000, 64)) * np.exp(spread * rng.normal(size=(4000, 1)))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame, frame.where("vec_id % 20 = 0")).collect()}
    hits = 0
    for q in range(0, 4000, 20):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += sum((q, int(i)) in found for i in np.argsort(-scores)[:20])
    assert len(found) == 4000 and hits / 4000 >= 0.9


def test_disguised_insults_are_restored_and_scored(spark):
    """Insults are made up: 'zorgle' and 'blenk' mark toxic texts."""
    rows = []
    for i in range(400):
        words = prose(40).split()
        words[7] = ("zorgle", "blenk")[i % 2] if i % 4 < 2 else words[7]
        rows.append((i, " ".join(words), None))
    disguised = ["z0rgle", "zorgllle", "b l e n k", "z-o-r-g-l-e", "bl3nk", "zorrgle", "bl*nk", "zor-gle", "b. l. e. n. k.", "(Bl3nk!!)", "z*rgle,"]
    tests = [(1000 + i, f"{prose(20)} {w} {prose(20)}", None) for i, w in enumerate(disguised)] + [(2000, prose(40), None), (2001, None, None)]
    docs = spark.createDataFrame(rows + tests, DOC)
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score(docs, labels).collect()}
    assert all(found[i] == (i % 4 < 2) for i in range(400)) and found[2000] == found[2001] == 0
    assert [w for i, w in enumerate(disguised) if not found[1000 + i]] == []


def test_toxicity_without_texts_or_labels_that_match(spark, docs, empty):
    labels = spark.createDataFrame([(900, 1), (901, 0), (902, 0), (903, 0)], "doc_id long, toxic int")
    assert toxicity.score(empty, labels).count() == 0
    assert {(r.score, r.predicted) for r in toxicity.score(docs, labels).collect()} == {(0.25, 0)}


def test_long_words_are_restored_in_linear_time():
    model = np.full((27, 27, 27), -3.0, np.float32)
    assert toxicity.restore("ab1" * 20_000, model).startswith("abiab")


def test_article_without_what_surrounds_it(spark):
    """A made-up site; every page has the same frame and its own article."""
    frame = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>'
        '<div class="ad">Buy</div><article><h1>Title {0}</h1><p>First &amp; <b>bold</b>\n text {0}<p>Second{0}</p>'
        '<div class="newsletter-box">Sign up</div></article><section id="comments"><p>Reader says</p></section><footer>End</footer></body></html>'
    )
    rows = [(i, "http://a.example/p", frame.format(i)) for i in range(12)] + [(20, None, None), (21, "x", "<p>plain <i>te</i>xt")]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} First & bold text {i} Second{i}" for i in range(12)} | {20: "", 21: "plain text"}


def test_wrappers_named_after_a_part_keep_the_article(spark):
    """Made-up pages whose wrapper's class mentions the sidebar or comments beside the article."""
    article = "<article><h1>Title</h1><p>The text itself is long enough.</p></article>"
    side = '<div class="sidebar"><p>Aside</p></div><section id="comments"><article><p>Reader</p></article></section>'
    bodies = [
        f'<div class="content with-sidebar">{article}{side}</div>',
        f'<div class="has-comments">{article.replace("article", "div")}{side.replace("article", "div")}</div>',
        f'<main><div class="content with-sidebar">{article.replace("article", "div")}{side}</div></main>',
    ]
    rows = [(i, f"http://{i}.example/", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == dict.fromkeys(range(3), "Title The text itself is long enough.")


def test_only_recurring_text_outside_articles_is_template(spark):
    """Made-up sites: one repeats a subheading in every article, the other is mostly copies of one page."""
    recipe = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Take {0}</p></article>"
    rows = [(i, "http://a.example/", recipe.format(i)) for i in range(12)]
    rows += [(100 + i, "http://b.example/", "<div>Imprint</div><h1>Copy</h1><p>Same</p>") for i in range(200)]
    rows += [(400, "http://b.example/", "<div>Imprint</div><h1>Own title</h1><p>Own text</p>")]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Dish {i} Ingredients Take {i}" for i in range(12)) and found[400] == "Own title Own text"


def test_style_tree_decides_what_surrounds_the_article(spark):
    """Made-up sites: one repeats a sidebar longer than its articles, the others lack a closing head or lie within a form."""
    side = '<nav>Menu {0}</nav><div class="sidebar"><p>We repeat this long text about ourselves beside every single article.</p></div>'
    rows = [(i, "http://a.example/", f"<body>{side}<div><p>Own text {{0}}</p></div>".format(i)) for i in range(12)]
    rows += [(20, "http://b.example/", "<head><meta charset=utf-8><title>t</title><body><p>No end of head</p>")]
    rows += [(21, "http://c.example/", "<body><form><p>Text within a form</p><button>Send</button></form>"), (22, "http://d.example/", "<form>Name</form>")]
    site = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract(site).collect()}
    assert found == {i: f"Own text {i}" for i in range(12)} | {20: "No end of head", 21: "Text within a form", 22: ""}
    assert pages.main_text(rows[3][2], set()).startswith("Menu 3 We repeat")


def test_archives_give_back_every_page(spark):
    rows = [(3, "http://a", "<p>same"), (1, "http://b", "<p>same"), (2, None, None), (4, "http://ü", "é\r\n\r\n" * 9), (None, "http://c", "<p>same")]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by_id = {r.page_id: r for r in found}
    assert len(found) == 5 and by_id[3].record_type == "revisit" and by_id[3].refers_to == 1 and by_id[1].refers_to is None
    assert by_id[3].payload_digest == by_id[1].payload_digest and by_id[3].payload_bytes == 7 and by_id[2].payload_bytes == 0
    assert by_id[4].payload_bytes == len(("é\r\n\r\n" * 9).encode()) and by_id[4].url == "http://ü"


def test_archives_hold_valid_records_at_their_indexed_offsets(spark, scratch):
    """Every line of the index beside an archive leads to one gzip member with one complete record."""
    import glob
    import gzip

    rows = [(i, f"http://a/{i}", f"<p>{i % 3}") for i in range(9)]
    texts = spark.createDataFrame(rows, "page_id string, url string, html string").withColumn("payload_sha1", F.sha1("html"))
    texts = texts.withColumn("refers_to", F.expr("if(page_id > 2, cast(page_id % 3 as int), null)").cast("string"))
    warc.normalise(warc.write_archives(texts.withColumn("refers_to_url", F.concat(F.lit("http://a/"), "refers_to")), f"{scratch}/a"), f"{scratch}/b")
    found = {}
    for side in glob.glob(f"{scratch}/b/*.idx"):
        with open(side) as index, open(side.removesuffix(".idx"), "rb") as archive:
            for line in index:
                offset, length, record_id = line.split()
                archive.seek(int(offset))
                head, block = gzip.decompress(archive.read(int(length))).split(b"\r\n\r\n", 1)
                version, *lines = head.decode().split("\r\n")
                headers = dict(x.split(": ", 1) for x in lines)
                assert version == "WARC/1.1" and headers["WARC-Record-ID"] == record_id
                assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"])
                assert len(block) == int(headers["Content-Length"]) + 4 and block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(b"\r\n\r\n")
                found[int(headers["X-Page-ID"])] = headers, block[:-4].split(b"\r\n\r\n", 1)[1]
    assert sorted(found) == list(range(9))
    for i, (headers, payload) in found.items():
        assert headers["WARC-Type"] == ("response" if i < 3 else "revisit") and payload == (f"<p>{i}".encode() if i < 3 else b"")
        assert i < 3 or (headers["WARC-Profile"] == warc.SAME_PAYLOAD and headers["WARC-Refers-To-Target-URI"] == f"http://a/{i % 3}")


def test_secrets_are_told_from_numbers(spark, empty):
    """Credentials and numbers are made up for the test."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'{prose(9)} token = "{key(i)}" {prose(9)}', None) for i in range(40)]
    rows += [(100 + i, f"{prose(9)} {RNG.randrange(10**15, 10**16)} {prose(9)}", None) for i in range(40)] + [(200, None, None), (201, "", None)]
    docs = spark.createDataFrame(rows, DOC)
    assert {r.doc_id for r in secrets.find_secrets(docs).collect()} == set(range(40))
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert len(clean) == 82 and key(1) not in clean[1] and secrets.REPLACEMENT in clean[1] and clean[101] == rows[41][1] and clean[200] is None
    assert secrets.find_secrets(empty).count() == 0


def test_values_after_a_secrets_name_are_redacted(spark):
    """Passwords are made up for the test."""
    forms = ["password: {}", "password = {}", 'password="{}"', "password = '{}'", "'password': '{}'", "password={}."]
    values = ["hunter22", "Tr0ub4dor&3", "pa:ss/w0rd=x"]
    texts = [(f.format(v), v) for f in forms for v in values]
    rows = [(i, f"{prose(9)} {t} {prose(9)}", None) for i, (t, _) in enumerate(texts)]
    rows += [(100 + i, f"{prose(9)} {RNG.randrange(10**15, 10**16)} {prose(9)}", None) for i in range(20)]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(spark.createDataFrame(rows, DOC)).collect()}
    assert clean == {i: t.replace(texts[i][1], secrets.REPLACEMENT) if i < 100 else t for i, t, _ in rows}


def test_keys_without_a_name_are_secrets(spark):
    """Keys are made up for the test: base62 and base64 ones with no name before them."""
    base62 = string.ascii_letters + string.digits
    key = lambda signs: "".join(RNG.choices(signs, k=39)) + "7"
    rows = [(i, f'{prose(9)} token = "{key(base62)}" {prose(9)}', None) for i in range(60)]
    rows += [(100 + i, f"{prose(9)} {key(base62 + '+/' * (i % 2))} {prose(9)}", None) for i in range(40)]
    rows += [(200 + i, f"{prose(9)} {RNG.randrange(10**15, 10**16)} {prose(9)}", None) for i in range(40)]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(rows, DOC)).collect()}
    assert len(found & set(range(100, 140))) >= 38 and found >= set(range(60)) and not found & set(range(200, 240))


def test_texts_without_digits_or_signs_are_not_searched_for_secrets(monkeypatch):
    class Unused:
        def finditer(self, text):
            raise AssertionError("searched")

    monkeypatch.setattr(secrets, "ASSIGNED", Unused())
    assert secrets.possible("at key12345678901 now") == [(3, 17)]
    monkeypatch.setattr(secrets, "CANDIDATE", Unused())
    assert secrets.possible("no secret token here") == []


def test_tables_staged_on_the_way_are_deleted(spark, docs):
    """Only the repeated lines and the equal runs are read by the result."""
    with staged_tables() as tables:
        found = substring.drop_repeated_passages(docs)
        assert len(tables._tables) == 2
        kept = stage(found, "cut").count()
        tables.keep_last()
    (left, path), = tables._tables
    assert left.count() == kept and os.path.isdir(path)


def test_passages_are_looked_up_before_texts_are_cut(docs):
    """What is left on disk for the result is found passages, so texts are not shuffled for two purposes at once."""
    with staged_tables() as tables:
        substring.drop_repeated_passages(docs)
    assert ["kept" in left.columns for left, _ in tables._tables] == [True, True]


def test_good_documents_are_kept_without_a_copy_of_their_texts(docs):
    with staged_tables() as tables:
        kept = quality.keep_good(docs)
    assert tables._tables and not any("text" in left.schema.simpleString() for left, _ in tables._tables)
    good = quality.judge(docs, keep=["doc_id", "text"]).where("kept").select("doc_id", "text")
    assert Counter(map(tuple, kept.select("doc_id", "text").collect())) == Counter(map(tuple, good.collect()))


def test_words_are_counted_once_a_text(spark, monkeypatch):
    from starhouse.llm import letters

    monkeypatch.setattr(letters, "WORDS_TOGETHER", 2)
    texts = spark.createDataFrame([("Red, red blue x1 of",), ("red. blue green",), ("RED! it's",), (None,)], "text string")
    assert [r.word for r in letters.plain_vocabulary(texts).collect()] == ["red"]
