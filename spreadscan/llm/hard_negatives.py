"""Hard negatives: rows of another label that score high against an anchor, but clearly below its positives.

The rows lie in an inverted multi-index. Each vector is cut in two halves, each half belongs to the nearest
entry of its own codebook, and the pair of entries names the row's cell. No row of a cell can score
higher than the sum of two half bounds, so a search opens cells from the highest sum down and stops once
no cell left can change its result. Results are exact whatever the codebooks hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscan.llm.staging import staged
from spreadscan.llm.vectors import matrix

NONE = -np.inf
INDEX = "shard int, is_query boolean, vec_id long, label long, vector array<long>, cell int"
#: What a search wants: its name, whether labels must agree, and the range and number of scores.
WANTED = "array<struct<name: long, low: double, high: double>>"


@dataclass
class Index:
    """Indexed rows (``INDEX``), the two codebooks with the greatest distance of a row to its entry, and for
    each pair of entries the shards that hold its rows (first, number)."""

    rows: DataFrame
    width: int
    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    shards: dict[int, tuple[int, int]]


def codebook(points: np.ndarray, entries: int, rounds: int = 10) -> np.ndarray:
    """Cluster centres of ``points`` (k-means from evenly spaced rows)."""
    centres = points[np.linspace(0, len(points) - 1, min(entries, len(points))).astype(int)].astype(float)
    for _ in range(rounds):
        own = nearest(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def build(vectors: DataFrame, cell_rows: int = 500, shard_rows: int = 20_000, most_entries: int = 128,
          sample_rows: int = 20_000) -> Index | None:
    """Index ``vectors`` (vec_id long, label long, vector array of whole numbers); None without rows.

    Rows with a null take no part, a repeated id counts once, and short vectors count as if they ended in zeros. The
    codebooks are fitted on about ``sample_rows`` rows, chosen by hash; every row is indexed. Cells with
    more than ``shard_rows`` rows, such as many copies of one vector, are dealt to several shards.
    """
    rows = staged(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id")
                  .agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector"), "vectors")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return None
    half, entries = width // 2, int(np.clip(round((count / cell_rows) ** 0.5), 1, most_entries))
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < max(1, (sample_rows << 20) // count) + 1)
    sample = chosen.select("vec_id", "vector").toArrow().sort_by("vec_id").column("vector").combine_chunks()
    points = matrix(sample, width) if len(sample) else np.zeros((1, width))
    books = codebook(points[:, :half], entries), codebook(points[:, half:], entries)
    second = len(books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b.column("vector"), width)
            parts = x[:, :half], x[:, half:]
            own = [nearest(p, book) for p, book in zip(parts, books)]
            far = [np.linalg.norm(p - book[o], axis=1) for p, book, o in zip(parts, books, own)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array((own[0] * second + own[1]).astype(np.int32)), *map(pa.array, far)],
                                             [*b.schema.names, "cell", "far_a", "far_b"])

    placed = staged(rows.mapInArrow(assign, "vec_id long, label long, vector array<long>, cell int, far_a double, far_b double"),
                    "vector-cells")
    radii = tuple(np.zeros(len(book)) for book in books)
    shards, shard, room = {}, 0, shard_rows
    # One row for each pair of codebook entries: at most most_entries squared.
    for cell, n, *far in sorted(placed.groupBy("cell").agg(F.count("*"), F.max("far_a"), F.max("far_b")).collect()):
        for radius, entry, distance in zip(radii, divmod(cell, second), far):
            radius[entry] = max(radius[entry], distance)
        if n > room:
            shard, room = shard + 1, shard_rows
        pieces = -(-n // shard_rows)
        shards[cell] = shard, pieces
        shard, room = (shard + pieces, shard_rows) if pieces > 1 else (shard, room - n)
    places = vectors.sparkSession.createDataFrame([(c, *p) for c, p in shards.items()], "cell int, first int, pieces int")
    dealt = placed.join(F.broadcast(places), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("pieces"))).cast("int").alias("shard"),
        F.lit(False).alias("is_query"), "vec_id", "label", "vector", "cell")
    return Index(dealt, width, books, radii, shards)


def half_bounds(index_books, radii, query: np.ndarray) -> list[np.ndarray]:
    """For both codebooks, the highest product that a half row of each entry can have with the query's half.

    A product exceeds that of the entry by at most distance times length; the last factor covers rounding.
    """
    half = index_books[0].shape[1]
    out = []
    for part, book, radius in zip((query[:half], query[half:]), index_books, radii):
        length = np.linalg.norm(part)
        slack = 1e-9 * length * (np.linalg.norm(book, axis=1) + radius + 1)
        out.append(book @ part + radius * length + slack)
    return out


def best_cells(bounds: list[np.ndarray]) -> Iterator[tuple[float, int, int]]:
    """All pairs of entries as (bound, entry, entry), highest sum of half bounds first (multi-sequence algorithm).

    The heap holds the pairs next to those already taken, so a search that stops early sorts only what it opened.
    """
    a, b = bounds
    by_a, by_b = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
    heap = [(-(a[by_a[0]] + b[by_b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(by_a[i]), int(by_b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(a[by_a[i]] + b[by_b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(a[by_a[i + 1]] + b[by_b[0]]), i + 1, 0))


class Best:
    """The k highest scores from ``low`` to ``high``, ties to the smaller id."""

    def __init__(self, low: float, high: float, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        """What a row must score to matter."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def _search_shards(index: Index, k: int, same_label: bool):
    books, radii, width, second = index.books, index.radii, index.width, len(index.books[1])

    def answer(cells, own_id, own_label, query, wanted):
        tops = [Best(w["low"], w["high"], k) for w in wanted]
        for bound, i, j in best_cells(half_bounds(books, radii, query)):
            left = [t for t in tops if t.low <= t.high and bound >= t.least]
            if not left:
                break
            if (cell := i * second + j) in cells:
                ids, labels, vectors = cells[cell]
                fits = ((labels == own_label) == same_label) & (ids != own_id)
                scores = vectors[fits] @ query
                for top in left:
                    top.add(scores, ids[fits])
        return [(w["name"], t) for w, t in zip(wanted, tops) if len(t.ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, cells = None, [], None
        for batch in batches:
            keys, is_query = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            ids, labels, cell_of = (batch.column(c).fill_null(0).to_numpy() for c in ("vec_id", "label", "cell"))
            vectors = matrix(batch.column("vector"), width)
            found = []
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                if lo == hi:
                    continue
                if keys[lo] != shard:
                    shard, parts, cells = keys[lo], [], None
                if not is_query[lo]:
                    parts.append((cell_of[lo:hi], ids[lo:hi], labels[lo:hi], vectors[lo:hi]))
                    continue
                if cells is None:
                    cells = _by_cell(parts)
                wanted = batch.column("wanted").slice(lo, hi - lo).to_pylist()
                for n, w in zip(range(lo, hi), wanted):
                    found += [(ids[n], name, top) for name, top in answer(cells, ids[n], labels[n], vectors[n], w)]
            sizes = [len(top.ids) for _, _, top in found]
            columns = [np.repeat(np.array([f[i] for f in found], np.int64), sizes) for i in (0, 1)]
            columns += [np.concatenate([getattr(f[2], name) for f in found] or [np.empty(0)]).astype(np.int64)
                        for name in ("ids", "scores")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "name", "vec_id", "score"])
    return run


def _by_cell(parts: list) -> dict[int, tuple[np.ndarray, ...]]:
    if not parts:
        return {}
    cell, *rows = (np.concatenate([p[i] for p in parts]) for i in range(4))
    order = np.argsort(cell, kind="stable")
    edges = np.flatnonzero(np.diff(cell[order])) + 1
    return {int(cell[group[0]]): tuple(r[group] for r in rows) for group in np.split(order, edges)}


def _reachable(index: Index, first_only: bool):
    """Send each query to the shard of its most promising cell, or to all others that can still matter to it."""
    books, radii, second = index.books, index.radii, len(index.books[1])
    cells = np.array(list(index.shards))
    spans = np.array(list(index.shards.values()))
    shard_of = np.concatenate([np.arange(first, first + n) for first, n in spans])
    cell_at = np.repeat(np.arange(len(cells)), spans[:, 1])
    width = index.width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            take, shards = [], []
            queries = matrix(batch.column("vector"), width)
            ids, leasts = batch.column("vec_id").to_numpy(), batch.column("least").to_numpy()
            for n, (query, least) in enumerate(zip(queries, leasts)):
                a, b = half_bounds(books, radii, query)
                bounds = (a[cells // second] + b[cells % second])[cell_at]
                # The shards of one large cell share its queries.
                top = shard_of[bounds == bounds.max()]
                home = top[ids[n] % len(top)]
                to = np.array([home]) if first_only else np.setdiff1d(shard_of[bounds >= least], [home])
                take.append(np.full(len(to), n))
                shards.append(to)
            rows = batch.take(pa.array(np.concatenate(take))) if take else batch
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shards or [np.empty(0)]).astype(np.int32)), *rows.columns[:-1]],
                                             ["shard", *rows.schema.names[:-1]])
    return run


def search(index: Index, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(query_id, name, rank, vec_id, score): for every query row and each range it wants, the k highest scores.

    ``queries`` has (vec_id, label, vector, wanted); only rows whose label agrees (or differs) and whose id
    differs count. A query first searches the shard of its best cell. The scores found there tell which
    other shards can still improve its result, and only those get a copy of it. A task holds one shard and one batch
    of queries.
    """
    schema = f"shard int, vec_id long, label long, vector array<long>, wanted {WANTED}"
    columns = ["shard", "is_query", "vec_id", "label", "vector", "cell", "wanted"]
    stored = index.rows.withColumn("wanted", F.lit(None).cast(WANTED))

    def searched(asked: DataFrame, first_only: bool) -> DataFrame:
        sent = asked.mapInArrow(_reachable(index, first_only), schema).withColumns(
            {"is_query": F.lit(True), "cell": F.lit(None).cast("int")})
        both = stored.select(*columns).unionByName(sent.select(*columns))
        n = max(first + pieces for first, pieces in index.shards.values())
        return both.repartition(n, "shard").sortWithinPartitions("shard", "is_query").mapInArrow(
            _search_shards(index, k, same_label), "query_id long, name long, vec_id long, score long")

    asked = queries.select("vec_id", "label", "vector", "wanted")
    home = staged(searched(asked.withColumn("least", F.lit(0.0)), True), "home-cells")
    # A range with k scores needs no lower ones; the query needs what the least demanding range needs.
    full = home.groupBy("query_id", "name").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    each = asked.select(F.col("vec_id").alias("query_id"), F.explode("wanted").alias("w")).select("query_id", "w.*")
    least = each.join(full, ["query_id", "name"], "left").groupBy("query_id").agg(
        F.min(F.greatest("low", F.col("kth").cast("double"))).alias("least"))
    away = searched(asked.join(least, F.col("vec_id") == F.col("query_id")).drop("query_id"), False)
    best = Window.partitionBy("query_id", "name").orderBy(F.desc("score"), "vec_id")
    return home.unionByName(away).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "name", "rank", "vec_id", "score")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         least: float = 0.3, most: float = 0.9) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor row.

    An anchor's positives are its highest-scoring other rows with its label. For each of them, the negatives are the
    highest-scoring rows with other labels whose score lies between ``least`` and ``most`` times the
    positive's. Fewer are returned where fewer exist, and ties go to the smaller id. See :func:`build` for what takes part. Scores
    are inner products of whole numbers, exact below 2**53; ``least`` and ``most`` count as hundredths.
    """
    index = build(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    anchors = index.rows.where(is_anchor).select("vec_id", "label", "vector")
    anything = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(-1e300).alias("low"), F.lit(1e300).alias("high")))
    found = staged(search(index, anchors.withColumn("wanted", anything), positives, True), "positives")
    low, high = F.lit(round(100 * least)) * F.col("score"), F.lit(round(100 * most)) * F.col("score")
    # Whole hundredths: the smallest and greatest whole score inside the range.
    ranges = found.groupBy("query_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("name"), F.ceil(low / 100).cast("double").alias("low"),
        F.floor(high / 100).cast("double").alias("high"))).alias("wanted"))
    asked = anchors.join(ranges, F.col("vec_id") == F.col("query_id")).drop("query_id")
    hard = search(index, asked, negatives, False)
    positive = found.select("query_id", F.col("vec_id").alias("name"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["query_id", "name"]).select(
        F.col("query_id").alias("anchor_id"), F.col("name").alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
