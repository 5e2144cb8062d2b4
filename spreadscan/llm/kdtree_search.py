"""Exact nearest neighbours by inner product, with one k-d tree for each shard of the vectors.

A coarse tree of median splits deals the vectors to regions, so that a shard holds neighbours and its bounding
box is small. A query first searches the shard it lies in. Its k-th score there tells which other boxes can
still hold a better row, and only their shards get a copy of the query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscan.llm.hard_negatives import Best
from spreadscan.llm.staging import staged
from spreadscan.llm.vectors import matrix, number_lists

LEAF = 256
MOST_REGIONS = 1024
#: Below every score.
LEAST = -(1 << 62)


def box_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest inner product that each query can have with a point of each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


class Regions:
    """Median splits of a sample along its widest side, ``depth`` times, as a rule that gives every vector a region."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.side, self.edge, self.below = [], [], []  # below: the first of two children, or 0 for a region
        open_ = [(sample, depth)]
        for part, left in open_:  # grows while it runs: children follow in pairs
            spread = np.ptp(part, axis=0) if part.size else np.zeros(1)
            side = int(spread.argmax())
            if not left or not spread[side]:
                self._add(0, 0.0, 0)
                continue
            values = part[:, side]
            edge = np.median(values)
            if edge == values.max():  # something must lie above the edge
                edge = values[values < edge].max()
            self._add(side, edge, len(open_))
            open_ += [(part[values <= edge], left - 1), (part[values > edge], left - 1)]
        self.side, self.edge, self.below = map(np.array, (self.side, self.edge, self.below))

    def _add(self, side: int, edge: float, below: int) -> None:
        self.side.append(side)
        self.edge.append(edge)
        self.below.append(below)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        while (inner := np.flatnonzero(self.below[at])).size:
            node = at[inner]
            at[inner] = self.below[node] + (vectors[inner, self.side[node]] > self.edge[node])
        return at


class Tree:
    """Median splits along the widest side, down to leaves of ``LEAF`` rows, with a tight bounding box for every node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        low, high, self.leaves, self.below = [], [], {}, []
        open_ = [np.arange(len(ids))]
        for rows in open_:  # grows while it runs: children follow in pairs
            part = vectors[rows]
            low.append(part.min(0))
            high.append(part.max(0))
            spread = high[-1] - low[-1]
            if len(rows) <= LEAF or not spread.any():
                self.leaves[len(self.below)] = ids[rows], part
                self.below.append(0)
                continue
            middle = len(rows) // 2
            order = np.argpartition(part[:, spread.argmax()], middle)
            self.below.append(len(open_))
            open_ += [rows[order[:middle]], rows[order[middle:]]]
        self.low, self.high = np.stack(low), np.stack(high)

    def search(self, own: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> Iterator[Best]:
        """The k best rows of each query among those with another id, at or above its ``floor``.

        The open node with the highest bound comes first. A search ends at the first one that can't reach the k-th
        score; equal bounds are still opened, as a tie may go to a smaller id.
        """
        for name, query, least, bounds in zip(own, queries, floor, box_bounds(queries, self.low, self.high).tolist()):
            best, heap = Best(least, np.inf, k), [(-bounds[0], 0)]
            while heap and -heap[0][0] >= best.least:
                node = heapq.heappop(heap)[1]
                if child := self.below[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                    heapq.heappush(heap, (-bounds[child + 1], child + 1))
                else:
                    ids, vectors = self.leaves[node]
                    scores = vectors @ query
                    scores[ids == name] = -np.inf
                    best.add(scores, ids)
            yield best


def _search_shards(k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            keys, query = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            ids, vectors = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width)
            floor = batch.column("floor").to_numpy().astype(np.float64)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (query[1:] != query[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                if lo == hi:
                    continue
                if keys[lo] != shard:
                    shard, parts, tree = keys[lo], [], None
                if not query[lo]:
                    parts.append((ids[lo:hi], vectors[lo:hi]))
                    continue
                if tree is None:
                    tree, parts = Tree(*(np.concatenate([p[i] for p in parts]) for i in (0, 1))), []
                found = list(tree.search(ids[lo:hi], vectors[lo:hi], floor[lo:hi], k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[lo:hi], [len(b.ids) for b in found])), pa.array(np.concatenate([b.ids for b in found])),
                     pa.array(np.concatenate([b.scores for b in found]).astype(np.int64))], ["query_id", "vec_id", "score"])
    return run


def _boxes(placed: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Regions that hold rows, their sizes, and the corners of their boxes: at most ``MOST_REGIONS`` times the width."""
    def corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, region = matrix(batch.column("vector"), width), batch.column("region").to_numpy()
            order = np.argsort(region, kind="stable")
            names, first, n = np.unique(region[order], return_index=True, return_counts=True)
            if len(names):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(n), *(number_lists(f.reduceat(x[order], first)) for f in (np.minimum, np.maximum))],
                    ["region", "n", "low", "high"])

    parts = placed.select("region", "vector").mapInArrow(corners, "region int, n long, low array<double>, high array<double>")
    sides = parts.select("region", "n", F.posexplode(F.arrays_zip("low", "high")).alias("side", "range"))
    each = sides.groupBy("region", "side").agg(F.sum("n").alias("n"), F.min("range.low").alias("low"), F.max("range.high").alias("high"))
    table = each.toArrow().sort_by([("region", "ascending"), ("side", "ascending")])
    region, n, low, high = (table.column(c).to_numpy().reshape(-1, width) for c in ("region", "n", "low", "high"))
    return region[:, 0], n[:, 0], low, high


def _reachable(low: np.ndarray, high: np.ndarray, first: np.ndarray, pieces: np.ndarray):
    """Copy each query to all shards but its own whose box can reach its k-th score."""
    shard_of, region_of = np.arange(pieces.sum()), np.repeat(np.arange(len(first)), pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = box_bounds(matrix(batch.column("vector"), low.shape[1]), low, high)
            reach = bounds >= batch.column("floor").to_numpy()[:, None]
            home = batch.column("shard").to_numpy()
            for lo in range(0, len(home), 100):  # some queries at a time: each may go to every shard
                query, shard = np.nonzero(reach[lo:lo + 100][:, region_of] & (shard_of != home[lo:lo + 100, None]))
                rows = batch.take(pa.array(query + lo))
                yield rows.set_column(0, "shard", pa.array(shard.astype(np.int32)))
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 10_000, sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of every query row with all other rows.

    ``vectors`` has (vec_id long, vector array of whole numbers). Rows with a null id or vector take
    no part; a repeated id counts once; short vectors count as if they ended in zeros. Ties go to the smaller vec_id.
    Scores are exact while they stay below 2**53.

    The splits between regions are fitted on about ``sample_rows`` rows, chosen by hash; every row is dealt by them. A region
    with more than ``shard_rows`` rows, such as many copies of one vector, becomes several shards. Queries reach a shard
    as a stream behind its vectors, so a task holds one shard and one batch of queries.
    """
    rows = staged(vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL")
                  .groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < (sample_rows << 20) // count + 1)
    sample = chosen.select("vec_id", "vector").toArrow().sort_by("vec_id").column("vector").combine_chunks()
    wanted = min(MOST_REGIONS, -(-count // shard_rows))
    regions = Regions(matrix(sample, width), int(wanted - 1).bit_length())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = regions.of(matrix(b.column("vector"), width)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), *b.columns], ["region", *b.schema.names])

    placed = staged(rows.mapInArrow(deal, "region int, vec_id long, vector array<long>"), "vector-regions")
    names, sizes, low, high = _boxes(placed, width)
    pieces = -(-sizes // shard_rows)
    first = np.cumsum(pieces) - pieces
    places = rows.sparkSession.createDataFrame(
        list(zip(names.tolist(), first.tolist(), pieces.tolist())), "region int, first int, pieces int")
    shard = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("pieces"))).cast("int").alias("shard")
    columns = ["shard", "vec_id", "vector", "floor"]
    stored = placed.join(F.broadcast(places), "region").select(shard, "vec_id", "vector", F.lit(LEAST).cast("long").alias("floor"))
    asked = stored.where(is_query)

    def searched(queries: DataFrame) -> DataFrame:
        both = stored.withColumn("is_query", F.lit(False)).unionByName(queries.withColumn("is_query", F.lit(True)))
        return both.repartition(int(pieces.sum()), "shard").sortWithinPartitions("shard", "is_query").mapInArrow(
            _search_shards(k, width), "query_id long, vec_id long, score long")

    home = staged(searched(asked), "home-neighbours")
    floors = home.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    known = asked.drop("floor").join(floors, F.col("vec_id") == F.col("query_id"), "left").select(
        "shard", "vec_id", "vector", F.coalesce("kth", F.lit(LEAST)).cast("long").alias("floor"))
    away = known.select(*columns).mapInArrow(_reachable(low, high, first, pieces),
                                             "shard int, vec_id long, vector array<long>, floor long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(searched(away)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
