"""Small corpora made up for the tests, with nulls, empty and repeated rows and an extra column."""

import gc
import os
import random
import weakref

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from spreadscan.llm import (decontamination, kdtree_search, language_id, line_templates, mixing, passages, quality,
                            samples, simhash, token_files, toxicity)
from spreadscan.llm.vectors import scaled
from spreadscan.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def corpus(spark, rows):
    """rows: (doc_id, text, lang, source); the extra column's name is one that operators return."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows], SCHEMA)


def prose(seed, n, words="ab cd ef gh ij kl mn op qr st uv wx yz".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, prose(1, 80), "en", "a"), (2, prose(1, 80), "en", "a"), (3, prose(3, 60), "en", None),
            (4, None, None, None), (5, "", "en", "b"), (6, " \n\t", "en", "b"), (7, "one", "en", "b"),
            (8, prose(8, 30_000), "en", "a"), (None, prose(9, 40), "en", "a"), (7, "one", "en", "b")]
    return corpus(spark, rows)


def labels(spark, ids, toxic=lambda i: i % 2, good=lambda i: i % 2):
    return spark.createDataFrame([(i, good(i), toxic(i)) for i in ids], "doc_id long, quality int, toxic int")


def test_fingerprints_and_groups_against_all_pairs(spark, odd):
    base = prose(20, 120).split()
    near = [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1:]), "en", "a") for i in range(0, 60, 3)]
    docs = odd.unionByName(corpus(spark, near))
    rows = docs.select("doc_id", "text").collect()
    marks = []
    for r in rows:
        words = (r.text or "").lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r.doc_id for r in rows]
    want = sorted((str(d), m, str(min((x for x, h in zip(ids, group) if h == g and x is not None), default=None)))
                  for d, m, g in zip(ids, marks, group))
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in got) == want
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {int(w[2]) for w in want if w[2] != "None"} | {None}


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_close_pairs_for_any_distance(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for bits in range(1, 6):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance).collect()
    want = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
    assert len(got) == len(want) and {frozenset(r) for r in got} == want


def test_benchmark_items_inside_documents(spark, odd):
    item = prose(50, 40)
    words = item.split()
    docs = odd.unionByName(corpus(spark, [
        (50, f"{prose(51, 5000)} {item.upper()}, {prose(52, 5000)}", "en", "a"),
        (51, f"{prose(53, 50)} {' '.join(words[:36])} {prose(54, 50)}", "en", "a"),
        (52, f"{prose(55, 50)} {' '.join(words[:25])} {prose(56, 50)}", "en", "a")]))
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "one"), (5, prose(57, 30))],
                                  "item_id long, text string")
    found = decontamination.contained_items(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(50, 1), (51, 1), (7, 4)}
    clean = decontamination.decontaminate(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 4
    assert decontamination.contained_items(docs.limit(0), items).isEmpty()


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [int(x) for x in rng.integers(-3, 4, 6)]) for i in range(400)] + [(400, None), (None, [1] * 6), (7, None)]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = kdtree_search.top_k(frame, F.col("vec_id") % 50 == 0, k=5, shard_rows=90).collect()
    want = []
    for q, v in vectors[:400:50]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in vectors[:400] if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == want
    raw = spark.createDataFrame([([0.5, float("nan")],), ([0.5, None],), (None,), ([0.5, -0.001],)], "v array<float>")
    assert [r[0] for r in raw.select(scaled(F.col("v"))).collect()] == [None, None, None, [128, -1]]


def test_queries_reach_only_shards_that_can_matter(spark, monkeypatch):
    """Twenty far clusters, one of them many copies of a vector: the result is exact, and few queries are copied."""
    rng, sent = np.random.default_rng(6), spark.sparkContext.accumulator(0)
    centres = rng.integers(-9, 10, (20, 8)) * 100
    rows = [(i, (centres[i % 20] + (rng.integers(-3, 4, 8) if i % 20 else 0)).tolist()) for i in range(2000)]
    reachable = kdtree_search._reachable

    def counted(*boxes):
        def run(batches):
            for batch in reachable(*boxes)(batches):
                sent.add(len(batch))
                yield batch
        return run

    monkeypatch.setattr(kdtree_search, "_reachable", counted)
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = kdtree_search.top_k(frame, F.col("vec_id") % 13 == 0, k=5, shard_rows=60).collect()
    x = np.array([v for _, v in rows])
    want = []
    for q in range(0, 2000, 13):
        scores = x @ x[q]
        order = [int(i) for i in np.lexsort((np.arange(2000), -scores)) if i != q][:5]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert sorted(map(tuple, got)) == want
    assert 0 < sent.value < 154 * (2000 // 60) / 3
    assert kdtree_search.top_k(frame.limit(0), F.lit(True)).isEmpty()


def test_mix_reaches_targets(spark, odd):
    docs = corpus(spark, [(i, prose(i, 5 + i % 90), "en", "abc"[i % 3] if i % 7 else None) for i in range(900)])
    weights = spark.createDataFrame([("a", 9.0), ("b", 1.0), ("c", 1.0), (None, 1.0)], "source string, weight double")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(sized, weights).toPandas()
    for _, part in plan.groupby("source", dropna=False):
        assert abs((part["size"] * part["epochs"]).sum() - part["target"].iloc[0]) <= part["size"].max()
        assert part["target"].iloc[0] <= 2 * part["source_size"].iloc[0] and part["epochs"].max() <= 2
    assert abs(plan.groupby("source", dropna=False)["target"].first().sum() - 1.5 * plan["size"].sum()) < 1e-6
    mixed = mixing.mix(docs, weights)
    assert mixed.columns == docs.columns and mixed.count() == plan["epochs"].sum()
    assert mixing.mix(odd.limit(0), weights).isEmpty()
    assert mixing.mix(odd, weights).count() > 0


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = odd.unionByName(corpus(spark, [
        (20, "  two  spaces \n\n and more ", None, None), (21, "it's <|endoftext|> hé \U0001f600!", None, None)]))
    out = work_dir(spark, "t-tokens")
    token_files.write_corpus(docs, out, open(path, encoding="utf-8").read(), end_id=2)
    got = token_files.read_corpus(spark, out).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for r, want in zip(got, rows, strict=True):
        ids = tokenizer.encode(want.text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (want.doc_id, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_kept_words_do_not_change_tokens():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = ["", " a", "a ", "one two\nthree. four", "it's 12,5 \u20ac\n", "tab\there \u00a0 x", "don't \nstop", "x\n\ny z\n w", "a. b\n.c ,", "\na", "a \n\nb", "a\n \nb", "a\n\n\nb c", "a\n\n\n\nb c", "a \n \nb", "a\n\n b", "\n\na b", "a b\n\n", "a\r\nb c", "\u00e9t\u00e9 \U0001f600 ok",
             *(prose(i, 50) for i in range(20))]
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.WordEncoder(definition, most=100)
    for text in texts:  # the kept words are dropped several times on the way
        ids = np.frombuffer(encoder.encode(text), encoder.type).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_freed_with_their_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    words = weakref.ref(encoder.words)
    gc.disable()  # which may take long to notice objects that refer to each other
    try:
        del encoder
        assert words() is None
    finally:
        gc.enable()


def test_letters_are_merged_once_for_all_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        words, merged = token_files.WordEncoder(f.read()).words, []
    merge = words.merge
    words.merge = lambda letters: merged.append(letters) or merge(letters)
    assert len({words[w] for w in ("house", "house,", "house.", "house!")}) == 4
    assert len(merged) == 1


def test_a_column_of_texts_merges_its_words_together():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, encoder, calls = Tokenizer.from_str(definition), token_files.WordEncoder(definition), []
    merge = encoder.words.merge
    encoder.words.merge = lambda letters: calls.append(len(letters)) or merge(letters)
    texts = [*(prose(i, 50) + ".\n\u00c9t\u00e9 12,5" for i in range(20)), None, "", "two  spaces", "\u6f22\u5b57 ok"]
    for _ in range(2):
        found = encoder.encode_all(pa.array(texts), end=b"\2\0").to_pylist()
        assert [np.frombuffer(ids, encoder.type).tolist() for ids in found] == [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    assert len(calls) == 1 and calls[0] > 100


def test_code_lengths_are_optimal_and_limited():
    assert token_files.code_lengths(np.array([5, 0, 1, 1, 9])).tolist() == [2, 0, 3, 3, 1]
    counts = 2 ** np.arange(40)
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() == 8 and (0.5 ** lengths).sum() == 1
    assert token_files.code_lengths(np.array([0, 3])).tolist() == [0, 1]


def test_repeated_passages_against_brute_force(spark, odd):
    shared = prose(70, 20)
    docs = odd.where("doc_id IS NOT NULL").unionByName(corpus(spark, [
        (30 + i, f"{prose(80 + i, 30)} {shared} {prose(90 + i, i)}", "en", "a") for i in range(12)] + [
        # Ids that come again: with a longer text, a short one, none, and the same one twice.
        (35, f"{prose(60, 200)} {shared}", "en", "a"), (36, shared, "en", "a"), (37, None, "en", "a"),
        (38, f"{shared} {prose(61, 9)}", "en", "a"), (38, f"{shared} {prose(61, 9)}", "en", "a")]))
    rows = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    runs = lambda words: [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
    least, want = {}, []
    for doc, words in rows:
        for run in runs(words):
            least[run] = min(doc, least.get(run, doc))
    for doc, words in rows:
        gone = {j for k, run in enumerate(runs(words)) if least[run] < doc for j in range(k, k + 13)}
        want.append((doc, " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    found = passages.remove_repeated(docs, 5).select("doc_id", "text", "n_words", "n_removed").collect()
    assert sorted(tuple(r) for r in found) == sorted(want)
    crowded = passages.repeated_passages(docs, 5, crowd=1).collect()
    assert {(r.doc_id, r.text_hash, j) for r in crowded for j in range(r.begin, r.end)} == {
        (r.doc_id, r.text_hash, j) for r in passages.repeated_passages(docs, 5).collect() for j in range(r.begin, r.end)}
    assert passages.remove_repeated(docs.limit(0)).isEmpty()


def test_copies_of_a_passage_are_not_gathered(spark, monkeypatch):
    shared, sizes = prose(70, 40), spark.sparkContext.accumulator(0)
    search = passages._search

    def counted(batches):
        def seen():
            for batch in batches:
                sizes.add(len(batch))
                yield batch
        return search(seen())

    monkeypatch.setattr(passages, "_search", counted)
    docs = corpus(spark, [(i, f"{prose(80 + i, 5)} {shared} {prose(900 + i, 5)}", "en", "a") for i in range(300)])
    left = passages.remove_repeated(docs.select("doc_id", "text"), 5).where("n_removed < 40 AND doc_id > 0")
    assert left.isEmpty() and sizes.value < 300 * 4
    sizes.value = 0
    assert passages.repeated_passages(docs, 5, crowd=20).where("doc_id = 0").isEmpty() and sizes.value < 100


def test_recurring_lines_go(spark, odd):
    rows = [(100 + i, f"{prose(i, 12)}\nPage {i} of 99\nSigned in as {prose(i + 500, 1)} since last year\n\n{prose(i + 900, 9)}",
             "en", "a") for i in range(15)]
    left = line_templates.drop_recurring(odd.unionByName(corpus(spark, rows))).where("doc_id >= 100").collect()
    assert {r.doc_id: r.text for r in left} == {i: "\n".join(t.split("\n")[k] for k in (0, 3, 4)) for i, t, *_ in rows}
    assert {(r.n_lines, r.n_dropped) for r in left} == {(5, 2)}
    null = line_templates.drop_recurring(odd).where("doc_id = 4").first()
    assert (null.text, null.n_lines, null.n_dropped) == (None, 0, 0)


def test_short_lines_with_a_common_opening_stay(spark):
    rows = [(i, f"It was then {prose(i, 1)}x{'abcdefghijklmno'[i]}\nIt was then {prose(i + 50, 1)} {prose(i + 90, 1)}{'abcdefghijklmno'[i]}",
             "en", "a") for i in range(15)]
    left = line_templates.drop_recurring(corpus(spark, rows)).collect()
    assert {r.doc_id: r.text for r in left} == {i: t for i, t, *_ in rows}


def test_templates_that_share_a_leaf_go(spark):
    # Two templates and prose with the same opening and length; in the second, both variable words recur in many documents.
    names, days = "Ann Bob Cid Dan Eve Fay Gus Hal Ida Jon Kim Leo".split(), "Mon Tue Wed Thu Fri Sat Sun".split()
    rows = [(i, "\n".join([f"Signed in as {prose(i, 1)}{i % 7 * 'q'} since last year ok", f"Signed in as {prose(i + 500, 5)}",
                           f"Signed in as guest {names[i % 12]} on {days[i % 7]} again"]), "en", "a") for i in range(150)]
    left = line_templates.drop_recurring(corpus(spark, rows)).collect()
    assert {r.doc_id: r.text for r in left} == {i: t.split("\n")[1] for i, t, *_ in rows}


def test_rows_of_numbers_go_only_if_they_repeat(spark):
    rows = [(i, f"2019 {i} 33\nv1.{i}\n{i} | {i * 7} | 5 | 6 | 7 | 8\n{i}\n7 8.5 120", "en", "a") for i in range(15)]
    left = line_templates.drop_recurring(corpus(spark, rows)).collect()
    assert {r.doc_id: r.text for r in left} == {i: t.removesuffix("\n7 8.5 120") for i, t, *_ in rows}


def test_languages_on_held_out_documents(spark, odd):
    # Made-up languages: each has syllables of its own and shares some with the other.
    kinds = {"aa": "ka lo mi ne su the".split(), "bb": "zug pra öst tle vor the".split()}
    docs = corpus(spark, [(i, prose(i, 40, kinds["ab"[i % 2] * 2]), "ab"[i % 2] * 2, "s") for i in range(120)])
    filters = language_id.train(docs)
    found = {r.doc_id: r.lang_pred for r in language_id.predict(docs, filters).collect()}
    assert found == {i: "ab"[i % 2] * 2 for i in range(120)}
    blank = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(odd, filters).collect()}
    assert blank[4] == blank[5] == blank[6] == ("und", 0.0)
    assert {r.lang_pred for r in language_id.predict(odd, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_quality_and_toxicity_on_held_out_documents(spark, odd):
    # "vile" stands for an insult; words with !! for junk.
    def text(i):
        words = prose(i, 60).split()
        return " ".join(words[:20] + ["vile"] + words[20:]) if i % 2 else " ".join(w + "!!" for w in words)

    docs = corpus(spark, [(i, text(i), "en", "s") for i in range(400)])
    marks = labels(spark, range(400))
    weights, net = quality.train(docs, marks), toxicity.train(docs, marks)
    for scores in (quality.score(docs, weights), toxicity.score(docs, net)):
        right = [(r.score >= 0.5) == r.doc_id % 2 for r in scores.collect()]
        assert sum(right) >= 0.97 * len(right)
    for scores in (quality.score(odd, weights), toxicity.score(odd, net)):
        assert scores.count() == odd.count() and scores.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    net.thresholds = toxicity.calibrate(docs, marks, net)
    kept = toxicity.remove_toxic(docs, net)
    assert kept.columns == docs.columns and kept.where("doc_id % 2 = 0").count() >= 195
    assert kept.where("doc_id % 2 = 1").count() <= 10
    assert quality.score(odd, quality.train(docs.limit(0), marks)).count() == odd.count()
    assert toxicity.score(odd, toxicity.train(docs.limit(0), marks)).count() == odd.count()


def test_thresholds_come_from_unseen_documents(spark, tmp_path, monkeypatch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    samples, sample = [], toxicity.labelled_sample

    def noted(*args, **options):
        samples.append(sample(*args, **options))
        return samples[-1]

    monkeypatch.setattr(toxicity, "labelled_sample", noted)
    labels(spark, range(300)).write.parquet(f"{tmp_path}/labels.parquet")
    corpus_pipeline.drop_toxic(spark, corpus(spark, [(i, prose(i, 9), "en", "s") for i in range(300)]), str(tmp_path))
    learned, calibrated = ({r.doc_id for r in s.collect()} for s in samples)
    assert len(learned) > 100 and len(calibrated) > 40 and not learned & calibrated


def test_few_texts_without_a_label_meet_the_labels(spark):
    docs = corpus(spark, [(i, f"text {i}", "en", "s") for i in [*range(3000), 5, None]])
    marks = labels(spark, range(0, 3000, 10))
    met = [r.doc_id for r in samples.maybe_among(docs, marks, 8 * 300).collect()]
    assert set(range(0, 3000, 10)) <= set(met) and met.count(5) in (0, 2) and len(met) < 1000
    wanted = marks.where(~samples.held_out(F.col("doc_id"))).count()
    for kind in ("long", "int", "string"):
        sample = samples.labelled_sample(docs, marks.withColumn("doc_id", F.col("doc_id").cast(kind)), "toxic")
        assert sample.count() == wanted


def test_tasks_send_changed_parameters_only(spark):
    """Means over the tasks, weighted by their documents; what no task changed stays."""
    start = np.arange(2000.0).reshape(1000, 2)

    def learn(batches, own):
        ids = [i for batch in batches for i in batch.column("id").to_pylist()]
        own[[7, 300]] += [len(ids), 1]
        own[ids] = -1
        return len(ids)

    learned = samples.learned_together(spark.range(600, 612).repartition(3), start, learn)
    sizes = [r["count"] for r in spark.range(600, 612).repartition(3).groupBy(F.spark_partition_id()).count().collect()]
    want = start.copy()
    want[[7, 300]] += [sum(n * n for n in sizes) / 12, 1]
    want[600:612] = -1
    assert np.allclose(learned, want)


def test_classifiers_learn_from_documents_behind_the_first_ones(spark):
    """Only documents that the first pass on the Spark driver leaves out tell the labels apart."""
    def text(i, late):
        return prose(i, 20) + (" vile" if i % 2 else " kind") * 3 * late

    ids = spark.range(1200).select("id", samples.place(F.col("id")).alias("place")).collect()
    docs = corpus(spark, [(i, text(i, place > 0.2), "en", "s") for i, place in ids])
    unseen = corpus(spark, [(i, text(i, True), "en", "s") for i in range(5000, 5100)])
    marks = labels(spark, range(1200))
    for scores in (quality.score(unseen, quality.train(docs, marks, limit=100)),
                   toxicity.score(unseen, toxicity.train(docs, marks, limit=100))):
        mean = {r.odd: r.mean for r in scores.groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.mean("score").alias("mean")).collect()}
        assert mean[1] > mean[0] + 0.1
