"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import collections
import hashlib
import os
import zlib
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultwright.llm import archives, curriculum, decontamination, exchange, jaccard, language, logbilinear, repetition, rules, substrings, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up texts: random words, copies, near copies, shared passages, runs and odd rows."""
    random = np.random.default_rng(7)
    vocabulary = [f"w{i}" for i in range(300)]
    def words(n):
        return random.choice(vocabulary, n).tolist()
    passage, base = words(60), words(120)
    rows = [" ".join(words(n)) for n in (5, 40, 90, 200)]
    rows += [" ".join(base)] * 3
    for i in (10, 50, 90):
        rows.append(" ".join([*base[:i], "Changed", *base[i + 1 :]]))
    rows += [" ".join(words(20) + passage + words(30)), " ".join(passage + words(10))]
    rows += ["same " * 80, "a b\n\na b\n\ta b", "", None, " \t\n", "x", "É ß\x0b<|endoftext|> it's 42 «ok»"]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", "clash") for i, text in texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, words string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def split(text):
    return (text or "").encode().split()


def test_repeated_passages_are_removed_everywhere(docs, empty):
    width = 35
    counts = collections.Counter(tuple(w[i : i + width]) for _, t in texts() for w in [split(t)] for i in range(len(w) - width + 1))
    expected = {}
    for key, text in texts():
        words = split(text)
        keep = [True] * len(words)
        for i in range(len(words) - width + 1):
            if counts[tuple(words[i : i + width])] > 1:
                keep[i : i + width] = [False] * width
        expected[key] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.without_repeats(docs, width).collect()}
    assert found == expected
    assert substrings.without_repeats(empty, width).count() == 0


@pytest.mark.parametrize(("width", "similarity", "part"), [(3, Fraction(9, 10), 1 << 20), (5, Fraction(4, 5), 150)])
def test_similar_documents_are_linked(docs, empty, monkeypatch, width, similarity, part):
    monkeypatch.setattr(jaccard, "PART_SHINGLES", part)
    sets = {}
    for key, text in texts():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    least = {key: key for key in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and len(x & y) >= similarity * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, width, similarity).collect()}
    assert found == {key: (len(sets[key]), least[key]) for key in sets}
    assert len(set(least.values())) < len(least)
    assert jaccard.similar_documents(empty).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokens.write_tokens(docs, str(tmp_path / "ids"), TOKENIZER)
    found = {r.doc_id: r for r in tokens.checksums(tokens.read_tokens(spark, str(tmp_path / "ids"))).collect()}
    start = 0
    for key, text in texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[key].start, found[key].n_tokens, found[key].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_arc_versions_become_warc(spark, tmp_path):
    # Two made-up archives of versions 1 and 2 with equal, small and binary payloads.
    fields = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    payloads = [b"x" * 200, b"small", bytes(range(256)), b"", b"a\r\n\r\nWARC/1.1\r\n" * 9]
    rows = []
    for version, names in fields.items():
        more = " 200 - - 0 f" if version == 2 else ""
        head = f"{version} 0 Example\n{names}\n".encode()
        arc = f"filedesc://f 0.0.0.0 2001 text/plain{more} {len(head)}\n".encode() + head
        for i, payload in enumerate(payloads):
            block = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n" + payload
            arc += f"\nhttp://e.org/{version}/{i} 192.0.2.1 2001020304050{version} text/html{more} {len(block)}\n".encode() + block
        rows.append((f"v{version}", arc))
    archives.write_warc(spark.createDataFrame(rows, "name string, content binary"), str(tmp_path / "warc"))
    found = {r.uri: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == 10
    for version in (1, 2):
        for i, payload in enumerate(payloads):
            row, revisit = found[f"http://e.org/{version}/{i}"], version == 2 and len(payload) >= 100
            assert row.type == ("revisit" if revisit else "response")
            assert (row.payload_bytes, row.digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert row.date == f"2001-02-03T04:05:0{version}Z"
            assert revisit == (row.refers_to == found[f"http://e.org/1/{i}"].record_id)


def test_leaks_are_found_and_clean_documents_left(spark, docs):
    passage = dict(texts())[10].split()[20:60]
    items = [(1, " ".join(passage).upper() + "!"), (2, "too short"), (3, None), (4, " ".join(f"q{i}" for i in range(30)))]
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start, r.similarity) for r in found} == {(10, 1, 20, 1.0), (11, 1, 0, 1.0)}


def test_repetition_measures(docs):
    found = {r.doc_id: r for r in repetition.repetition_quality(docs).collect()}
    assert (found[12].n_words, found[12].n_repeat_words, found[12].kept) == (80, 80, False)
    assert (found[13].n_dup_lines, found[13].word_chars) == (1, 6)
    assert found[3].kept and not found[15].kept and found[18].n_symbols == 4


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * (i % 50), [None, "a", "b", "c"][i % 4]) for i in range(2000)]
    mix = curriculum.mixed_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    taken, target = collections.Counter(), {}
    for r in mix:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert len(r.positions) == r.copies <= 3 and all(0 <= p <= 1 for p in r.positions)
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in mix))
    assert curriculum.shared_out(np.array([10.0, 1000.0]), np.array([3.0, 1.0]), 3).tolist() == [30.0, 980.0]
    assert curriculum.mixed_sources(empty.withColumn("source", F.lit("a"))).count() == 0


def test_mix_fills_targets_around_long_documents(spark):
    sizes = [100] * 400 + [30_000] * 3 + [7, 5, 3, 2, 1] * 4
    rows = [(i, "w " * n, source) for source in "ab" for i, n in enumerate(sizes, 1000 * (source == "b"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = curriculum.mixed_sources(docs, lambda place, time: np.full(len(time), [1.0, 3.0][place])).collect()
    for part in ([r for r in mix if r.doc_id < 1000], [r for r in mix if r.doc_id >= 1000]):
        gap = part[0].target - sum(r.taken for r in part)
        least = min(r.copies for r in part)
        assert 0 <= gap < min((r.size for r in part if r.copies == least), default=1)
        last = sorted(r.positions[-1] for r in part if r.copies > least)
        assert len(set(last)) == len(last)


@pytest.mark.parametrize("long", [1, 3])
def test_mix_repeats_documents_where_unused_ones_are_too_long(spark, long):
    sizes = {"a": [900] * long + [40, 30, 20, 10, 5, 0], "b": [50] * 100, None: [7]}
    rows = [(i, "w " * n, source) for source in sizes for i, n in enumerate(sizes[source])]
    docs = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    source = {i: row[2] for i, row in enumerate(rows)}
    for weights in ([1.0, 9.0, 1.0], [1.0, 1.0, 1.0], [9.0, 1.0, 5.0]):
        mix = curriculum.mixed_sources(docs, lambda place, time, weights=weights: np.full(len(time), weights[place])).collect()
        for name in sizes:
            part = [r for r in mix if source[r.doc_id] == name]
            gap = part[0].target - sum(r.taken for r in part)
            assert -1e-6 <= gap < min((r.size for r in part if r.size and r.copies < 3), default=1)
            assert all(len(r.positions) == r.copies <= 3 and r.positions == sorted(r.positions) for r in part)


def test_models_on_held_out_rows(spark):
    folder = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    docs, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 1
    statistics = rules.text_statistics(docs).select("row.doc_id", *rules.STATISTICS)
    model = rules.trained(statistics, labels.where(~held))
    scored = statistics.where(held).withColumn("good", model.score() >= 0.5).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("good") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    found = language.predicted(docs.where(held), language.trained(docs.where(~held))).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_model_is_normalised(docs, empty):
    random = np.random.default_rng(1)
    keys = np.unique(random.integers(1, 1 << 60, 900).astype(np.uint64))
    model = logbilinear.untrained(keys, random.integers(1, 50, len(keys)), np.ones(logbilinear.ENDINGS), 9)
    size, end = model.firsts[-1], model.firsts[-1] - 1
    model.learn(np.append([end] * logbilinear.CONTEXT, random.integers(0, size, 2000)), np.arange(2000) + logbilinear.CONTEXT)
    every = np.column_stack([np.tile(random.integers(0, size, logbilinear.CONTEXT), (size, 1)), np.arange(size)])
    places = np.arange(size) * every.shape[1] + logbilinear.CONTEXT
    assert np.exp(model.log_odds(every.ravel(), places)).sum() == pytest.approx(1, abs=1e-4)
    found = {r.doc_id: r for r in logbilinear.scored(docs, F.col("doc_id") != 2).collect()}
    assert found[14].n_tokens == found[15].n_tokens == 1 and found[14].n_known == 1
    assert found[1].train_tokens == sum(len(split(t)) + 1 for i, t in texts() if i != 2)
    assert logbilinear.scored(empty, F.lit(True)).count() == 0


def test_language_model_learns_from_every_position(spark):
    rows = spark.range(2000).select(F.repeat(F.lit("a b c d "), 50).alias("text"), (F.col("id") % 4 > 0).alias("training"))
    model = logbilinear.untrained(np.zeros(0, np.uint64), np.zeros(0, int), np.ones(logbilinear.ENDINGS), 1)
    assert logbilinear.taught(model, exchange.written_blocks(rows, "text")).learned == 1500 * 201


def test_rare_words_depend_on_context():
    """Made-up words: two share an ending and follow a different word each."""
    random = np.random.default_rng(2)
    keys = np.arange(1, 401, dtype=np.uint64) * np.uint64(logbilinear.ENDINGS)
    model = logbilinear.untrained(keys, np.append(np.full(396, 90), [9, 9, 9, 9]), np.zeros(logbilinear.ENDINGS), 1)
    pairs = np.array([[396, 397], [398, 399]])[random.integers(0, 2, 3000)]
    tokens = model.ids[np.column_stack([random.integers(0, 396, (3000, 3)), pairs]).ravel()]
    for _ in range(60):
        model.learn(tokens, np.arange(logbilinear.CONTEXT, len(tokens)))
    before = model.ids[[*range(7), 396]]
    right, wrong = (model.log_odds(np.append(before, model.ids[word]), np.array([logbilinear.CONTEXT]))[0] for word in (397, 399))
    assert right > wrong + 1
