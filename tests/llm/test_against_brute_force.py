"""Leaks and mixing targets against plain Python that compares or shares everything step by step."""

import random
import re

import pytest

from spreadscan.llm import decontamination, mixing
from tests.llm.test_corpus import corpus, prose


def _shingles(text):
    words = re.sub(r"[\W_]+", " ", (text or "").lower()).split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_leaks_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    items = [(i, prose(i, 5 + 3 * i)) for i in range(20)] + [(20, None), (21, "?!"), (22, "two words")]
    docs = [(900, None), (901, ""), (902, "Two, words!"), (903, "two words more")]
    for n in range(120):  # parts of items, cut anywhere and with some words replaced
        words = items[rng.randrange(20)][1].split()
        part = words[rng.randrange(3):len(words) - rng.randrange(4)]
        part = [w if rng.random() > 0.02 else "other" for w in part]
        docs.append((n, f"{prose(1000 + n, 30)} {' '.join(part)}. {prose(2000 + n, 30)}"))
    want = set()
    for d, text in docs:
        for i, item in items:
            held, all_ = _shingles(text), _shingles(item)
            if all_ and 5 * len(held & all_) >= 4 * len(all_):
                want.add((d, i, len(held & all_), len(all_)))
    found = decontamination.contained_items(corpus(spark, [(d, t, "en", "a") for d, t in docs]),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.shared, r.n) for r in found.collect()} == want
    assert 20 < len(want) < 120 and (902, 22, 1, 1) in want


@pytest.mark.parametrize("sizes", [[900, 50, 300, 10], [10, 10, 10, 10], [5000, 1, 0, 40]])
def test_targets_equal_sharing_step_by_step(spark, sizes):
    names, weights = ["a", "b", "c", None], [3.0, 1.0, 2.0, 3.0]
    docs = [(100 * s + i, names[s], size // 10 + (i < size % 10)) for s, size in enumerate(sizes) for i in range(10)]
    targets, left, open_ = [0.0] * 4, 1.5 * sum(sizes), {0, 1, 2, 3}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit >= 2 * sizes[s]}
        for s in full or open_:
            targets[s] = 2.0 * sizes[s] if full else weights[s] * unit
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    plan = mixing.plan_mix(spark.createDataFrame(docs, "doc_id long, source string, size long"),
                           spark.createDataFrame(list(zip(names, weights)), "source string, weight double")).collect()
    assert len(plan) == len(docs)
    for s, name in enumerate(names):
        rows = [r for r in plan if r.source == name]
        assert {r.source_size for r in rows} == {sizes[s]} and rows[0].target == pytest.approx(targets[s])
        assert abs(sum(r.epochs * r["size"] for r in rows) - targets[s]) <= max(r["size"] for r in rows)
        assert all(r.epochs <= 2 for r in rows)
