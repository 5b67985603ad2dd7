"""Approximate nearest neighbours with a graph built by NN-descent.

The graph links every vector to the nearest ones known so far. It starts from vectors that lie
next to each other in a few random orders. Each round then joins the neighbours of every vector
with one another, since a neighbour of a neighbour is likely one as well.

A query walks the graph greedily from its own vector: it looks at the neighbours of the nearest
vectors found, and ends when these lead to nothing new. Queries that lie close together walk as one
block. Vectors stay in groups of neighbouring ones and the queries come to them, so a step of all
walks reads the table once at most, however many queries there are.
The number of nearest vectors that a walk follows grows with the square root of the table.

Equal vectors are one node of the graph, so a vector with very many copies costs no more than
another. Distances are Euclidean; those of results are exact, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.session import fresh_dir

#: Vectors next to each other in a random order are compared in blocks of so many.
BLOCK = 1024
#: Hubs whose neighbours are joined at once, and nodes that queries visit together, as powers of two.
HUB_BITS, GROUP_BITS = 8, 13
#: Queries that walk the graph together, as a power of two.
WALKER_BITS = 7
#: Exact distances are computed for so many pairs at a time.
PAIRS = 65_536
#: Stands where no vector was found; larger than every node.
NONE = np.iinfo(np.int64).max
EDGES = "a long, b long, distance double"


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of the vectors that are not null or zero, hold finite numbers only and have the commonest length."""
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def _nearest(edges: DataFrame, count: int, by: str = "a", other: str = "b") -> DataFrame:
    order = Window.partitionBy(by).orderBy("distance", other)
    return edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank")


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float32) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _edges(a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "distance": pa.array(distance, pa.float64())})


def _in_random_order(nodes: DataFrame, partitions: int, seed: int) -> DataFrame:
    """The rows (.., vector) so that vectors pointing the same way tend to be near each other."""
    length = len((nodes.first() or {"vector": []})["vector"])
    random = np.random.default_rng(seed)
    planes = [F.array(*(F.lit(float(x)) for x in random.normal(size=length))) for _ in range(5)]
    value = [F.aggregate(F.zip_with("vector", p, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) for p in planes]
    # A few signs group the vectors; a projection orders those in a group.
    code = sum(((v > 0).cast("int") * (1 << i) for i, v in enumerate(value[1:])), F.lit(0))
    placed = nodes.withColumns({"__code": code, "__place": value[0]})
    return placed.repartitionByRange(partitions, "__code", "__place").sortWithinPartitions("__code", "__place").drop("__code", "__place")


def _numbered(rows: DataFrame, name: str, path: str) -> DataFrame:
    """The rows with their places from 0 in ``name``, in the order of the partitions and without gaps."""
    placed = _stored(rows.withColumn("__place", F.monotonically_increasing_id()), path)
    # The upper bits of a place are the partition, the lower 33 count inside it.
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("__size"))
    before = F.sum("__size").over(Window.orderBy("__part")) - F.col("__size")
    starts = sizes.select("__part", before.alias("__start"))
    number = F.col("__start") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("__part", part).join(F.broadcast(starts), "__part").withColumn(name, number).drop("__part", "__place", "__start")


def _compare_adjacent(count: int):
    """Edges from every vector to the ``count`` nearest in its block of adjacent rows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                ids, points = part.column("node").to_numpy(), _matrix(part.column("vector"))
                points -= points.mean(axis=0)
                squares = (points * points).sum(axis=1)
                apart = squares[:, None] + squares - 2 * (points @ points.T)
                np.fill_diagonal(apart, np.inf)
                width = min(count, len(ids) - 1)
                if width:
                    near = np.argpartition(apart, width - 1, axis=1)[:, :width]
                    found = np.sqrt(np.maximum(np.take_along_axis(apart, near, axis=1), 0))
                    yield from _edges(np.repeat(ids, width), ids[near].ravel(), found.ravel()).to_batches()
    return compare


def _join_neighbours(count: int):
    """Compares the neighbours of each hub with one another; returns edges that improve the graph."""
    def join(around: pa.Table) -> pa.Table:
        hubs = around["hub"].to_numpy()
        ids, at, member = np.unique(around["node"].to_numpy(), return_index=True, return_inverse=True)
        reach, points = around["reach"].to_numpy()[at], _matrix(around["vector"])[at]
        points -= points.mean(axis=0)
        squares = (points * points).sum(axis=1)
        order = np.argsort(hubs, kind="stable")
        _, sizes = np.unique(hubs, return_counts=True)
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        met = np.full((len(sizes), sizes.max()), -1)
        met[np.repeat(np.arange(len(sizes)), sizes), place] = member[order]
        there = points[met]
        apart = np.sqrt(np.maximum(squares[met][:, :, None] + squares[met][:, None, :] - 2 * (there @ there.transpose(0, 2, 1)), 0))
        good = (apart < reach[met][:, :, None]) & (met >= 0)[:, :, None] & (met >= 0)[:, None, :] & (met[:, :, None] != met[:, None, :])
        hub, x, y = np.nonzero(good)
        pair, at = np.unique(met[hub, x] * len(ids) + met[hub, y], return_index=True)
        a, b, distance = pair // len(ids), pair % len(ids), apart[hub, x, y][at]
        order = np.lexsort((distance, a))
        a, b, distance = a[order], b[order], distance[order]
        kept = np.arange(len(a)) - np.searchsorted(a, a) < count
        return _edges(ids[a[kept]], ids[b[kept]], distance[kept])
    return join


def _both_ways(edges: DataFrame, count: int) -> DataFrame:
    """(hub, node): the neighbours of every node, and the ``count`` nearest nodes that it is a neighbour of."""
    back = _nearest(edges, count, by="b", other="a").select(F.col("b").alias("hub"), F.col("a").alias("node"))
    return edges.select(F.col("a").alias("hub"), F.col("b").alias("node")).unionByName(back).distinct()


def build_graph(nodes: DataFrame, folder: str, neighbours: int = 16, orders: int = 3, rounds: int = 3) -> DataFrame:
    """Edges (a, b, distance) from every node (node, vector) to its ``neighbours`` nearest found.

    A round brings at most ``neighbours`` vectors to every node: half of them are its nearest, the
    others have it among theirs.
    """
    partitions = max(1, min(nodes.count() // (8 * BLOCK), 100_000))
    edges = nodes.mapInArrow(_compare_adjacent(neighbours), EDGES)
    for seed in range(1, orders):
        edges = edges.unionByName(_in_random_order(nodes, partitions, seed).mapInArrow(_compare_adjacent(neighbours), EDGES))

    def best(found: DataFrame) -> DataFrame:
        return _nearest(found.groupBy("a", "b").agg(F.min("distance").alias("distance")), neighbours)

    edges = _stored(best(edges), f"{folder}/graph-0")
    for number in range(1, rounds + 1):
        around = _both_ways(_nearest(edges, neighbours // 2), neighbours // 2)
        full = edges.groupBy("a").agg(F.when(F.count("*") == neighbours, F.max("distance")).alias("reach"))
        points = nodes.join(full, F.col("node") == F.col("a"), "left").select("node", "vector", F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
        met = around.join(points, "node").withColumn("hubs", F.shiftright("hub", HUB_BITS))
        better = met.groupBy("hubs").applyInArrow(_join_neighbours(neighbours), EDGES)
        edges = _stored(best(edges.unionByName(better)), f"{folder}/graph-{number}")
    return edges


class _Best:
    """The nearest vectors seen so far for a block of queries; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, near: np.ndarray, distance: np.ndarray):
        self.queries, self.near, self.distance = queries, near, distance

    @classmethod
    def within(cls, queries: np.ndarray, limits: np.ndarray, count: int) -> _Best:
        """Nothing found yet; vectors farther from a query than its limit are not wanted."""
        return cls(queries, np.full((len(queries), count), NONE), np.repeat(limits[:, None], count, axis=1))

    def measure(self, ids: np.ndarray, points: np.ndarray) -> None:
        """Take in vectors by their exact distances."""
        count = self.near.shape[1]
        own, squares = (self.queries * self.queries).sum(axis=1), (points * points).sum(axis=1)
        rough = own[:, None] + squares - 2 * (self.queries @ points.T)
        # What rounding can add to or take from a rough square.
        slack = 4 * (points.shape[1] + 4) * np.finfo(np.float64).eps * (own + squares.max())
        limit = self.distance[:, -1] ** 2
        if count < len(ids):
            limit = np.minimum(limit, np.partition(rough, count - 1, axis=1)[:, count - 1] + slack)
        query, point = np.nonzero(~(rough > (limit + slack)[:, None]))
        exact = np.empty(len(query))
        for first in range(0, len(query), PAIRS):
            apart = self.queries[query[first:first + PAIRS]] - points[point[first:first + PAIRS]]
            exact[first:first + PAIRS] = np.sqrt((apart * apart).sum(axis=1))
        self.add(query, ids[point], exact)

    def add(self, query: np.ndarray, ids: np.ndarray, distance: np.ndarray) -> None:
        """Take in vectors by their distances from the queries at these places."""
        count = self.near.shape[1]
        query = np.concatenate([np.repeat(np.arange(len(self.queries)), count), query])
        distance, near = np.concatenate([self.distance.ravel(), distance]), np.concatenate([self.near.ravel(), ids])
        order = np.lexsort((near, distance, query))
        first = np.searchsorted(query[order], np.arange(len(self.queries)))
        kept = order[first[:, None] + np.arange(count)]
        self.distance, self.near = distance[kept], near[kept]


STATE = "block long, ids binary, queries binary, near binary, distance binary, limits binary, seen binary, asks array<struct<group: long, wanted: binary>>"
FOUND = "block long, query binary, near binary, distance binary, next binary"


def _state(block: int, ids: bytes, best: _Best, seen: np.ndarray, wanted: np.ndarray) -> pa.RecordBatch:
    """A block of queries (node numbers ``ids``) that has seen some nodes and wants to look at others."""
    groups = wanted >> GROUP_BITS
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    asks = [{"group": int(groups[i]), "wanted": part.tobytes()} for i, part in zip(starts, np.split(wanted, starts[1:]), strict=False)]
    row = {"block": block, "ids": ids, "queries": best.queries.tobytes(), "near": best.near.tobytes(), "distance": best.distance.tobytes(),
           "limits": best.distance[:, -1].tobytes(), "seen": np.union1d(seen, wanted).tobytes(), "asks": asks}
    kinds = [("block", pa.int64()), *((name, pa.binary()) for name in list(row)[1:-1]),
             ("asks", pa.list_(pa.struct([("group", pa.int64()), ("wanted", pa.binary())])))]
    return pa.RecordBatch.from_pylist([row], pa.schema(kinds))


def _restored(row: dict, beam: int) -> _Best:
    near, distance = np.frombuffer(row["near"], np.int64).reshape(-1, beam), np.frombuffer(row["distance"], np.float64).reshape(-1, beam)
    return _Best(np.frombuffer(row["queries"], np.float64).reshape(len(near), -1), near, distance)


def _start(beam: int):
    """A block of queries that has found nothing yet; each is to look at its own node first."""
    def start(walkers: pa.Table) -> pa.Table:
        ids, queries = walkers["node"].to_numpy(), _matrix(walkers["vector"], np.float64)
        best = _Best.within(queries, np.full(len(ids), np.inf), beam)
        return pa.Table.from_batches([_state(walkers["block"][0].as_py(), ids.tobytes(), best, ids[:0], np.unique(ids))])
    return start


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of sorted rows with one key each; a key's rows may come in several slices."""
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for first, last in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if first < last:
                yield int(keys[first]), batch.slice(first, last - first)


def _visit(beam: int):
    """Measures the nodes of a group that blocks of queries ask for.

    A group's nodes come first, then the blocks that visit it. A block is told which nodes are near
    enough to one of its queries, and which neighbours these have.
    """
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, ids = None, [], None
        for group, rows in _runs(batches, "group"):
            if group != at:
                at, parts, ids = group, [], None
            members = rows.column("block").null_count
            if members:
                parts.append(rows.slice(0, members).select(["node", "vector", "links"]))
            for row in rows.slice(members).select(["block", "queries", "limits", "wanted"]).to_pylist():
                if ids is None:
                    nodes = pa.Table.from_batches(parts).combine_chunks().sort_by("node")
                    ids, points, links = nodes["node"].to_numpy(), _matrix(nodes["vector"], np.float64), nodes["links"]
                limits = np.frombuffer(row["limits"], np.float64)
                best = _Best.within(np.frombuffer(row["queries"], np.float64).reshape(len(limits), -1), limits, beam)
                place = np.searchsorted(ids, np.frombuffer(row["wanted"], np.int64))
                best.measure(ids[place], points[place])
                query, rank = np.nonzero(best.near != NONE)
                near = best.near[query, rank]
                opened = links.take(pa.array(np.searchsorted(ids, np.unique(near)))).combine_chunks().flatten().to_numpy()
                found = [query, near, best.distance[query, rank], np.unique(opened)]
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in found)],
                                                 ["block", "query", "near", "distance", "next"])
    return visit


def _advance(beam: int):
    """Gathers what each block of queries found; the block's state comes first."""
    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, best, seen, ahead = None, b"", None, None, None
        for block, rows in _runs(batches, "block"):
            for row in rows.to_pylist():
                if block != at:
                    if best:
                        yield _state(at, ids, best, seen, np.setdiff1d(ahead, seen))
                    at, ids, best, seen = block, row["ids"], _restored(row, beam), np.frombuffer(row["seen"], np.int64)
                    ahead = seen[:0]
                    continue
                query, near, following = (np.frombuffer(row[name], np.int64) for name in ("query", "near", "next"))
                best.add(query, near, np.frombuffer(row["distance"], np.float64))
                ahead = np.union1d(ahead, following)
        if best:
            yield _state(at, ids, best, seen, np.setdiff1d(ahead, seen))
    return advance


def search_graph(queries: DataFrame, nodes: DataFrame, links: DataFrame, folder: str, count: int, beam: int) -> DataFrame:
    """Edges (a, b, distance) from ``queries``, a part of the ``nodes``, to the ``count`` nearest nodes found.

    ``links`` (hub, node) is the graph; nodes are numbered from 0 without gaps. The walk ends when the
    ``beam`` nearest nodes of each query lead to no new ones. More than ``count`` edges are returned
    where the last ones are equally far.
    """
    partitions = max(1, min(queries.count() >> (WALKER_BITS + 2), 100_000))
    ordered = _numbered(queries.repartitionByRange(partitions, "node").sortWithinPartitions("node"), "walker", f"{folder}/walkers")
    blocks = ordered.select(F.shiftright("walker", WALKER_BITS).alias("block"), "node", "vector").groupBy("block")
    state = _stored(blocks.applyInArrow(_start(beam), STATE), f"{folder}/walk-0")
    linked = links.groupBy("hub").agg(F.collect_list("node").alias("links"))
    linked = nodes.join(linked, F.col("node") == F.col("hub"), "left").select(
        F.shiftright("node", GROUP_BITS).alias("group"), "node", "vector", F.coalesce("links", F.array().cast("array<long>")).alias("links"))
    linked = _stored(linked, f"{folder}/linked")
    step = 0
    while not state.where(F.size("asks") > 0).isEmpty():
        step += 1
        visits = state.select("block", "queries", "limits", F.inline("asks"))
        visited = linked.join(visits.select("group").distinct(), "group", "left_semi")
        rows = visited.unionByName(visits, allowMissingColumns=True).repartition("group")
        found = rows.sortWithinPartitions("group", F.col("block").asc_nulls_first()).mapInArrow(_visit(beam), FOUND)
        rows = state.drop("asks", "limits").withColumn("found", F.lit(0)).unionByName(found.withColumn("found", F.lit(1)), allowMissingColumns=True)
        rows = rows.repartition("block").sortWithinPartitions("block", "found")
        state = _stored(rows.mapInArrow(_advance(beam), STATE), f"{folder}/walk-{step}")

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                best, ids = _restored(row, beam), np.frombuffer(row["ids"], np.int64)
                query, place = np.nonzero((best.near != NONE) & (best.distance <= best.distance[:, min(count, beam) - 1, None]))
                yield from _edges(ids[query], best.near[query, place], best.distance[query, place]).to_batches()

    return state.mapInArrow(results, EDGES)


def nearest_vectors(table: DataFrame, is_query: Column, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows found for every row with ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance); ties go to the
    smaller id. ``is_query`` is a condition on ``id``. Vectors that are null or zero, hold null or
    non-finite numbers, or differ in length from most take no part, nor do rows without an id.
    Rows that share an id and a vector count once. Fewer rows than ``count`` give all of them.
    """
    folder = fresh_dir(table.sparkSession, "neighbours")
    vectors = usable_vectors(table, id_col, vector_col).distinct()
    # Of equal vectors, the first ones by id are all that a result can hold.
    copies = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    first = _stored(first, f"{folder}/first")
    # Nodes are numbered in an order that puts close vectors near each other.
    distinct = first.where("copy = 1").select("vector")
    partitions = max(1, min(distinct.count() // (8 * BLOCK), 100_000))
    nodes = _stored(_numbered(_in_random_order(distinct, partitions, 0), "node", f"{folder}/placed"), f"{folder}/nodes")
    members = _stored(first.join(nodes, "vector").select("node", "id"), f"{folder}/members")

    asked = vectors.where(is_query).select(F.col("id").alias("query_id"), "vector").join(nodes, "vector")
    asked = _stored(asked.select("query_id", F.col("node").alias("a")), f"{folder}/asked")
    links = _stored(_both_ways(build_graph(nodes, folder), 16), f"{folder}/links")
    beam = max(8 * (count + 1), math.isqrt(nodes.count()))
    starts = nodes.join(asked, F.col("node") == F.col("a"), "left_semi")
    near = search_graph(starts, nodes, links, folder, count + 1, beam)
    # Copies of a query vector share one answer, less the query itself.
    answers = near.join(members, F.col("b") == F.col("node")).select("a", "id", "distance")
    answers = _nearest(answers, count + 1, other="id")
    paired = asked.select("query_id", "a").join(answers, "a").where("query_id <> id")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (paired.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score")))
