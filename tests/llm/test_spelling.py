"""Spelling variants against all pairs of words, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from vaultwright.llm import spelling

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(texts, letters, count, ratio):
    counts = Counter(w.translate(FOLD) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v), default=None) for w, found in near.items()}
    forms = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}
    rows = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (counts[word], len(near[word]), form, counts.get(form), root)
    return rows


@pytest.fixture(scope="module")
def texts():
    """Made up: random words with misspellings of misspellings, long words and odd rows."""
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(2, 8))) for _ in range(60)}
    lines = [" ".join([w.upper() if i % 3 else w] * draw.choice([1, 2, 5, 11, 60])) for i, w in enumerate(sorted(words))]
    chain = ["colour " * 130, "colur " * 25, "colr " * 5, "colours " * 130]
    long = ["x" * 3000 + " " + "x" * 1500 + "y" + "x" * 1499] * 5
    return [*lines, *chain, *long, *long, None, "", " 12 × 中文 ", "same same"]


@pytest.mark.parametrize(("letters", "count", "chunk"), [(2, 1, 100_000), (4, 5, 3)])
def test_variants_equal_a_comparison_of_all_words(spark, texts, monkeypatch, letters, count, chunk):
    monkeypatch.setattr(spelling, "CHUNK_WORDS", chunk)
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(docs, min_letters=letters, min_count=count, ratio=5).collect()
    expected = expected_variants(texts, letters, count, 5)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(expected)
    assert any(row[4] != row[2] for row in expected.values() if row[2])


def test_no_documents_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_a_scan_skips_prefixes_beyond_one_edit():
    words = ["ab" + c + d + "zz" for c in "cdefgh" for d in "cdefgh"]
    first, second = spelling.near_pairs(words, np.array([True] + [False] * (len(words) - 1)))
    pairs = {(words[a], words[b]) for a, b in zip(first, second, strict=True)}
    assert pairs == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}
