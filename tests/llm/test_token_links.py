"""Tokenizer alignment against comparing all tokens of a text by their bytes, on made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from starhouse.llm import token_links

TEXTS = [
    "The quick brown fox, and the lazy dog.", "the the the", "日本語のテキスト é ü 😀", "a", "  two  spaces \n\n and\ttabs ", "x" * 3000,
    "<|endoftext|> and <s> are text", "taken away by ▁ here", "", None, "Thermodynamically speaking 12345678", "the the the",
]


def slow(texts):
    """Tokens, groups and links of each text from the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    out = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            spans = [[(sum(map(len, x[:i])), sum(map(len, x[: i + 1]))) for i in range(len(x))] for x in (bytes_a, bytes_b)]
            links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
            ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
            groups = [[[n for n, (_, e) in enumerate(x) if low < e <= high] for x in spans] for low, high in zip([0, *ends], ends)]
            out.append((ids_a, ids_b, groups, links))
        else:
            out.append(([], [], [], []))
    return out


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "no id here", None), (0, TEXTS[0], "other")]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string")


def test_alignment_equals_comparing_all_tokens(docs):
    texts = [*TEXTS, "no id here", TEXTS[0]]
    expected = slow(texts)
    n = Counter((a[i], b[j]) for a, b, _, links in expected for i, j in links)
    highest = {}
    for (_, b), count in n.items():
        highest[b] = max(highest.get(b, 0), count)
    rows = []
    for doc_id, (a, b, groups, links) in zip([*range(len(TEXTS)), -1, 0], expected):
        counts = [(n[a[i], b[j]], highest[b[j]]) for i, j in links]
        text = ";".join("|".join(",".join(str(ids[t]) for t in side) for ids, side in zip((a, b), g)) for g in groups)
        rows.append((doc_id, len(a), len(b), len(groups), len(links), sum(c == h for c, h in counts), sum(c for c, _ in counts), text))
    found = token_links.align_tokenizers(docs).na.fill({"doc_id": -1}).collect()
    assert sorted(map(tuple, found)) == sorted(rows)
    digests = {r.groups for r in token_links.align_tokenizers(docs, digest=True).collect()}
    assert digests == {r[-1] and hashlib.sha256(r[-1].encode()).hexdigest() for r in rows}


def test_links_one_by_one(docs):
    expected = dict(enumerate(slow(TEXTS)))
    found = [tuple(r)[:3] for r in token_links.token_links(docs.where("doc_id > 0")).collect()]
    assert sorted(found) == sorted((d, i, j) for d, (_, _, _, links) in expected.items() if d for i, j in links)
    found = [tuple(r)[:3] for r in token_links.token_links(docs.where("doc_id > 0"), within="groups").collect()]
    assert sorted(found) == sorted((d, i, j) for d, (_, _, groups, _) in expected.items() if d for g in groups for i in g[0] for j in g[1])


def test_blocks_change_nothing(monkeypatch):
    ends = [np.cumsum(np.random.default_rng(i).integers(1, 6, 500)) for i in (1, 2)]
    ends = [np.unique(np.append(e[e < 1000], 1000)) for e in ends]
    common = np.intersect1d(*ends)
    whole = token_links.overlaps(*ends, common)
    monkeypatch.setattr(token_links, "BLOCK_BYTES", 7)
    assert all((x == y).all() for x, y in zip(whole, token_links.overlaps(*ends, common)))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_links.align_tokenizers(empty).count() == 0 and token_links.token_links(empty).count() == 0
