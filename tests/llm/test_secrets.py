"""Secrets by pattern and by learned format. All credentials here are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from vaultwright.llm import secrets
from vaultwright.llm.automata import inferred

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"


def made_up_key(draw):
    return "key_" + "".join(draw.choices(UPPER + LOWER + DIGITS, k=24))


def ordinary_word(draw):
    return "".join(draw.choices(["ment", "tion", "er", "an", "ing", "re", "est"], k=draw.randint(4, 7)))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        words = [ordinary_word(draw) for _ in range(30)]
        if i % 2:
            words.insert(7, f'api_key = "{made_up_key(draw)}"')
        if i % 10 == 0:
            words.insert(20, made_up_key(draw))
        rows.append((i, " ".join(words), "clash"))
    rows += [(400, None, "x"), (401, "", "x"), (401, "", "x"), (None, "é token: 0123456789abcdef!", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(4)


def test_patterns_keep_their_rules():
    def found(text):
        return [x[:3] for x in secrets.known_secrets(text)]

    assert found("é token: 0123456789abcdef!") == [("assign", 2, 25), ("hex", 9, 25)]
    assert found("SECRET = 'abcdefghijk' secret='abcdefghijkl'") == [("assign", 23, 43)]
    assert found("token: secret = 'abcdefghijkl'") == []  # the first match takes the second name
    assert found("AKIAAKIA0123456789 AKIA123") == [("access", 0, 18)]
    assert found("AKIA" + "0" * 16) == [("access", 0, 20), ("hex", 4, 20)]
    assert found("0123456789abcde 0123456789ABCDEF") == []
    assert found("") == []


def test_secrets_without_a_name_are_found_by_their_format(docs):
    found = {}
    for row in secrets.secrets(docs, secrets.learned_formats(docs)).collect():
        found.setdefault(row.doc_id, []).append(row.spans)
    texts = {row.doc_id: row.text for row in docs.collect()}
    planted = caught = 0
    for i in range(400):
        (spans,) = found[i]
        known = [s for s in spans if s.known]
        assert [s.kind for s in known] == ["assign"] * (i % 2)
        added = [texts[i][s.start : s.end] for s in spans if not s.known]
        assert all(value.startswith("key_") for value in added)
        planted, caught = planted + (i % 10 == 0), caught + len(added)
    assert planted == 40 and caught >= 36
    assert found[400] == [[]] and found[401] == [[], []]
    assert [s.kind for s in found[None][0]] == ["assign", "hex"]


def test_few_examples_leave_the_patterns(spark, docs):
    few = docs.where("doc_id < 20 or doc_id is null")
    spans = secrets.secrets(few, secrets.learned_formats(few)).selectExpr("inline(spans)").collect()
    assert Counter(s.known for s in spans) == {True: 12}
    none = docs.limit(0)
    assert secrets.secrets(none, secrets.learned_formats(none)).count() == 0


def test_an_automaton_is_a_distribution_and_keeps_a_fixed_beginning():
    draw = np.random.default_rng(1)
    model = inferred([bytes([0, 1, *draw.integers(2, 6, 10)]) for _ in range(500)], 6)
    assert np.allclose(np.exp(model.logs).sum(axis=1) + np.exp(model.stops), 1)
    strings = np.array([0, 1, 2, 3, 4, 1, 0, 2, 3, 4])
    good, bad, empty = model.log_likelihoods(strings, np.array([0, 5, 3]), np.array([5, 10, 3]))
    assert good > bad + 5 and empty == model.stops[0]
