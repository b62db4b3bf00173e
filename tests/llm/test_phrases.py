"""Phrases against a plain count of all word sequences, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from vaultwright.llm import phrases, tries

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_phrases(docs, longest, min_count, top):
    counts, sizes = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    often = {x: n for x, n in counts.items() if len(x) > 2 and n >= min_count}
    for (lang, *words), a in often.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        size = len(words)
        inside = any(
            2 * n >= a and other == lang and any(rest[i : i + size] == words for i in range(len(rest) - size + 1))
            for (other, *rest), n in often.items() if len(rest) > size
        )
        if not inside:
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def texts():
    draw = random.Random(2)
    words = ["New", "york", "city", "of", "é", "da-da", "Ünd", "x y", "a|b"]
    rows = []
    for _ in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(draw.randint(1, 60)))
        rows.append((draw.choice(["en", "en", "fr", None]), text))
    rows += [("en", "New York city hall. " * 400), ("fr", None), (None, ""), ("de", "once only here"), ("und", "go go go go " * 5)]
    return rows


@pytest.mark.parametrize(("longest", "min_count", "top", "share"), [(3, 10, 2000, 500_000), (4, 3, 7, 40), (2, 5, 50, 500_000)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, min_count, top, share):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", share)
    docs = spark.createDataFrame([(*row, "clash", 7) for row in texts()], "lang string, text string, phrase string, n int").repartition(5)
    found = phrases.collocations(docs, longest, min_count, top).collect()
    assert {tuple(row) for row in found} == expected_phrases(texts(), longest, min_count, top)
    assert len({(row.lang, row.rank) for row in found}) == len(found)


def test_more_phrases_take_no_more_passes_over_the_text(spark, monkeypatch):
    docs = spark.createDataFrame(texts(), "lang string, text string")
    keep, passes = phrases.written, []
    monkeypatch.setattr(phrases, "written", lambda df: passes.append(df) or keep(df))
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 500_000)
    phrases.phrase_counts(docs, 3, 3)
    with_one_trie = len(passes)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 40)
    phrases.phrase_counts(docs, 3, 3)
    assert len(passes) == 2 * with_one_trie


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_trie_holds_its_phrases_and_no_others():
    draw = np.random.default_rng(4)
    rows = np.unique(draw.integers(1, 700, (5000, 3)).astype(np.uint64), axis=0)
    trie = tries.double_array(rows[::2], np.full(len(rows[::2]), 3))
    states, at = np.full(len(rows), trie.root), np.arange(len(rows))
    for column in range(3):
        going, states = trie.step(states, trie.numbers(rows[at, column]))
        at = at[going]
    assert at.tolist() == list(range(0, len(rows), 2))
    assert trie.phrase[states].tolist() == list(range(len(at)))
