"""Whitening, hard negatives and quality rules against brute force on small rows made up for the tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadscan.llm import hard_negatives, quality_rules, whitening
from spreadscan.llm.words import Words, blocks

VECTORS = "vec_id long, label long, vector array<long>, score string"


def table(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    rows = [(i, int(lab), [int(c) for c in v], "x") for i, (v, lab) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, VECTORS)


@pytest.mark.parametrize("spectrum", [[9, 5, 3, 1], [7, 2, 2, 2, 1], [4 + 1e-9, 4, 4 - 1e-9, 1, 1e-3], [1] * 6, [5, 0, 0]])
def test_eigenvectors_to_double_precision(spectrum):
    rng = np.random.default_rng(len(spectrum))
    turn = np.linalg.qr(rng.normal(size=(len(spectrum), len(spectrum))))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        turn = turn + turn @ (np.eye(len(turn)) - turn.T @ turn) / 2
    a = turn @ np.diag(np.array(spectrum, np.longdouble)) @ turn.T
    values, vectors = whitening.eigen(a)
    assert np.allclose(values, sorted(spectrum, reverse=True), rtol=0, atol=1e-15 * max(spectrum) * 4)
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-15
    assert np.abs(a @ vectors - vectors * values).max() < 4e-15 * max(spectrum)
    for k, value in enumerate(spectrum):
        if min(abs(value - v) for j, v in enumerate(spectrum) if j != k) > 0.5:
            assert abs(abs(vectors[:, np.argmin(abs(values - value))] @ turn[:, k]) - 1) < 1e-15


def test_whitened_vectors_against_numpy(spark):
    rng = np.random.default_rng(1)
    x = np.rint(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 40 + 1_000_000).astype(np.int64)
    x[7] = x[8]
    vectors = table(spark, x).unionByName(spark.createDataFrame([(900, 1, None, "x")], VECTORS)).repartition(5)
    model = whitening.fit(vectors, 4)
    got = whitening.whiten(vectors, model).orderBy("vec_id").collect()
    assert model.n == 400 and [r.vec_id for r in got] == list(range(400))
    assert [int(r.deviation) for r in got] == ((x * 400 - x.sum(0)) ** 2).sum(1).tolist()
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    z = np.array([r.whitened for r in got])
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(z * np.sign((z * want).sum(0)), want, atol=1e-8)
    assert model.total_variance == pytest.approx(values.sum()) and whitening.identity_error(whitening.whiten(vectors, model), model) < 1e-9


def test_whitening_of_odd_tables(spark):
    empty = whitening.fit(table(spark, []))
    assert empty is None and whitening.whiten(table(spark, []), empty).count() == 0
    flat = table(spark, [[3, 1], [3, 2], [3]])  # no variance in the first place; the short row ends in 0
    model = whitening.fit(flat)
    assert len(model.variances) == 1 and model.variances[0] == pytest.approx(2 / 3)
    same = table(spark, [[5, 5]] * 3)
    assert whitening.whiten(same, whitening.fit(same)).select("whitened").first()[0] == []
    wide = table(spark, [[4_000_000_000], [0], [1]])
    assert int(whitening.whiten(wide, whitening.fit(wide)).where("vec_id = 0").first().deviation) == (3 * 4_000_000_000 - 4_000_000_001) ** 2


def mined(x, labels, anchors, positives=5, negatives=10):
    out = []
    scores = x @ x.T
    for a in anchors:
        order = sorted((i for i in range(len(x)) if i != a), key=lambda i: (-scores[a, i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            high = scores[a, p]
            fits = [i for i in order if labels[i] != labels[a] and 30 * high <= 100 * scores[a, i] <= 90 * high]
            out += [(a, p, rank, i, high, scores[a, i]) for rank, i in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.2, 1.0])
def test_hard_negatives_against_all_pairs(spark, spread, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 7))
    x = np.rint(100 * (centres[rng.integers(0, 8, 900)] + spread * rng.normal(size=(900, 7)))).astype(np.int64)
    x[300:500] = x[300]  # copies of one vector fill a cell
    labels = rng.integers(0, 4, 900)
    vectors = table(spark, x, labels).unionByName(spark.createDataFrame(
        [(None, 1, [1] * 7, "x"), (950, None, [1] * 7, "x"), (951, 1, None, "x")], VECTORS))
    monkeypatch.setattr(hard_negatives.build, "__defaults__", (20, 60, 128, 300))
    got = hard_negatives.mine(vectors, F.col("vec_id") % 30 == 0).collect()
    assert sorted(map(tuple, got)) == mined(x, labels, range(0, 900, 30))


def test_searches_skip_cells_and_shards(spark):
    """On well separated clusters a search opens few cells, and few shards get a copy of a query."""
    rng = np.random.default_rng(5)
    x = np.rint(1000 * np.eye(16)[np.arange(1600) % 16] + rng.normal(size=(1600, 16))).astype(np.int64)
    index = hard_negatives.build(table(spark, x), cell_rows=10, shard_rows=110, sample_rows=1600)
    shards = 1 + max(first for first, _ in index.shards.values())
    queries = index.rows.where("vec_id < 160").select("vec_id", "label", "vector", F.lit(None).cast(hard_negatives.WANTED).alias("wanted"),
                                                      F.lit(900_000.0).alias("least"))
    schema = f"shard int, vec_id long, label long, vector array<long>, wanted {hard_negatives.WANTED}"
    sent = queries.mapInArrow(hard_negatives._reachable(index, False), schema).count()
    assert shards > 8 and sent < 160 * shards / 4
    bounds = [np.array([3.0, 9.0, 1.0]), np.array([2.0, 5.0])]
    sums = [b for b, _, _ in hard_negatives.best_cells(bounds)]
    assert sums == sorted((a + b for a in bounds[0] for b in bounds[1]), reverse=True)


def test_hard_negatives_of_odd_tables(spark):
    everyone = F.lit(True)
    assert hard_negatives.mine(table(spark, []), everyone).count() == 0
    assert hard_negatives.mine(table(spark, [[1]]), everyone).count() == 0
    got = hard_negatives.mine(table(spark, [[10], [10], [5], [-5], [9, 0]], [1, 1, 2, 2, 2]), everyone).collect()
    assert sorted((r.anchor_id, r.positive_id, r.negative_id) for r in got) == [(0, 1, 2), (0, 1, 4), (1, 0, 2), (1, 0, 4)]


TEXTS = [None, "", " \n\t", "one", "a b c a b c", "a b c d a b c", "x\n\nx\n x\nx ", "Ünï #cödé| <b>\x0bpipe\x0c", "a " * 9 + "\n" + "a " * 9,
         "no\xa0break space", "w" * 5000 + " " + "v" * 3000, "l1 l2 l3\nl1 l2 l3\nl1 l2 l3"]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_text_counts_against_regular_expressions(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    got = quality_rules.text_counts(docs).orderBy("doc_id").select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r) for r in got.collect()] == [counted(t) for t in TEXTS]


@pytest.mark.parametrize("size", [1, 7, 64])
def test_blocks_cut_no_word(size):
    texts = [(t or "").encode() for t in TEXTS]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    whole, parts = Words(data, offsets), list(blocks(data, offsets, size))
    assert sum(Words(data, p).counts for p in parts).tolist() == whole.counts.tolist()
    assert [(p[0], p[-1]) for p in parts] == sorted((p[0], p[-1]) for p in parts) and parts[-1][-1] == len(data)


def test_rules_earn_trust_by_agreement(spark):
    """Two rules that agree outvote one that says something else at random; nothing here is labelled."""
    rng = np.random.default_rng(0)
    rows = []
    for i in range(3000):
        bad = i % 5 == 0
        rows.append((i, 100, 500, 40 if bad else 0, 10, 300 if bad else 480, 10, 0, int(rng.choice([0, 20, 45]))))
    counts = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS))
    right = quality_rules.fit(counts)
    assert right["letters"] > 0.99 and right["symbols"] > 0.99 and right["repeated_words"] == 0.5
    kept = counts.where(quality_rules.probability(right) >= 0.5)
    assert kept.count() == 2400 and kept.where("n_symbols > 0").count() == 0
    assert set(quality_rules.fit(counts.limit(0)).values()) == {0.9}
