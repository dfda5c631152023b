"""Approximate nearest neighbours by a neighbour graph (NN-descent).

Every distinct vector starts with the nearest ones among small groups drawn by
random hyperplanes.  Rounds of joins then send each vector to those that have
it as a neighbour, where neighbours of the same vector are compared with each
other, and each keeps the nearest it has met.  A query walks the finished graph
greedily: it looks at the neighbours of the nearest vectors found so far until
they bring nothing nearer.

A vector is never sent to more places than it has neighbours' lists to stand
in, of which there are ``NEIGHBOURS`` for each vector, and equal vectors are one
node, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctsentry.llm.tables import running_total, stored
from acctsentry.llm.vectors import matrix, usable_vectors
from acctsentry.sources.tables import read_table

NEIGHBOURS = 32
GROUP = 4096
DRAWS = 8
# The nearest vectors that a query keeps on its walk, all of them looked at.
BEAM = 96
# Neighbours of a vector that are compared with each other in a round, and
# vectors whose neighbours a query looks at in a step.
LOOKED_AT = 16
# The graph is finished when a round changes fewer than this share of it.
SETTLED = 0.01
PAIRS = "node long, near long, score float"


def nearest(pairs: DataFrame, k: int) -> DataFrame:
    """``node, near``: each node's ``k`` best (score, id), best first.  Tasks pass
    on only the best of a node, so it may be near any number of others."""
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "near"))
    best = pairs.groupBy("node", "near").agg(F.max("score").alias("score")).withColumn("place", place).where(F.col("place") <= k)
    ranked = F.sort_array(F.collect_list(F.struct("place", "score", F.col("near").alias("id"))))
    return best.groupBy("node").agg(F.transform(ranked, lambda x: F.struct(x["score"].alias("score"), x["id"].alias("id"))).alias("near"))


def _pairs(graph: DataFrame) -> DataFrame:
    return graph.select("node", F.explode("near").alias("one")).select("node", F.col("one.id").alias("near"), "one.score")


def first_neighbours(vectors: DataFrame, dims: int, count: int, group: int) -> DataFrame:
    """Each node's nearest ones in ``DRAWS`` groups of at most ``group``."""
    planes = max(0, (count // group).bit_length())
    draws = DRAWS if planes else 1
    normals = np.random.default_rng(0).standard_normal((dims, draws * planes)).astype(np.float32)

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (_floats(batch.column("vector"), dims) @ normals > 0).reshape(batch.num_rows, draws, planes)
            cells = (sides << np.arange(planes)).sum(2) + np.arange(draws) * (1 << planes)
            rows = np.repeat(np.arange(batch.num_rows), draws)
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(rows)), pa.array(cells.ravel().astype(np.int64))], ["node", "cell"])

    def compare(table: pa.Table) -> pa.Table:
        nodes, values = table["node"].to_numpy(), _floats(table["vector"], dims)
        k = min(NEIGHBOURS, len(nodes) - 1)
        out = []
        for at in range(0, len(nodes) if k else 0, 512):
            scores = values[at : at + 512] @ values.T
            rows = np.arange(len(scores))
            scores[rows, rows + at] = -np.inf
            best = np.argpartition(scores, -k, axis=1)[:, -k:]
            out.append((np.repeat(nodes[at : at + 512], k), nodes[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
        node, near, score = (np.concatenate(x) for x in zip(*out)) if out else (nodes[:0], nodes[:0], np.zeros(0, np.float32))
        return pa.table({"node": node, "near": near, "score": score})

    # A cell that holds more than a group is cut, so equal vectors can't fill a task.
    cells = running_total(stored(vectors.mapInArrow(draw, "node long, cell long"), "cells"), ["cell"], ["node"], F.lit(1), "number")
    groups = cells.select("node", "cell", F.floor(F.col("number") / group).alias("part"))
    return nearest(groups.join(vectors, "node").groupBy("cell", "part").applyInArrow(compare, PAIRS), NEIGHBOURS)


def _floats(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, dims)


def _members(lists: DataFrame, vectors: DataFrame, *extra: str) -> DataFrame:
    """``center, members``: the vectors (and ``extra`` columns) of the nodes that
    each center's row of ``lists`` (``center, node``) names."""
    one = F.struct("node", *extra, "vector")
    return lists.join(vectors, "node").groupBy("center").agg(F.collect_list(one).alias("members"))


def _opened(column: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """How many members each row has, and the members' columns."""
    flat = column.flatten()
    return np.diff(column.offsets.to_numpy()), {field.name: flat.field(i) for i, field in enumerate(flat.type)}


def compare_neighbours(graph: DataFrame, vectors: DataFrame, dims: int) -> DataFrame:
    """Pairs of nodes that are neighbours of the same node, at least one of them
    since the last round, and nearer than the farthest neighbour that they have."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 2048) for b in batches for at in range(0, b.num_rows, 2048)):
            sizes, members = _opened(batch.column("members"))
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # Groups have at most LOOKED_AT members, so they fit in one block.
            shape = (len(sizes), LOOKED_AT)
            values, floors = np.zeros((*shape, dims), np.float32), np.full(shape, np.inf, np.float32)
            nodes, fresh = np.full(shape, -1), np.zeros(shape, bool)
            values[row, place] = _floats(members["vector"], dims)
            floors[row, place] = members["floor"].to_numpy(zero_copy_only=False)
            nodes[row, place] = members["node"].to_numpy(zero_copy_only=False)
            fresh[row, place] = members["fresh"].to_numpy(zero_copy_only=False)
            scores = values @ values.transpose(0, 2, 1)
            good = (scores > floors[:, :, None]) & (fresh[:, :, None] | fresh[:, None, :]) & (nodes[:, None, :] >= 0)
            good[:, np.arange(LOOKED_AT), np.arange(LOOKED_AT)] = False
            group, one, other = np.nonzero(good)
            yield pa.RecordBatch.from_pydict({"node": nodes[group, one], "near": nodes[group, other], "score": scores[group, one, other]})

    floor = F.when(F.size("near") >= NEIGHBOURS, F.element_at("near", -1)["score"]).otherwise(F.lit(float("-inf"))).cast("float")
    held = vectors.join(graph.select("node", floor.alias("floor")), "node")
    lists = graph.select(F.col("node").alias("center"), F.explode(F.slice("near.id", 1, LOOKED_AT)).alias("node"), "fresh")
    lists = lists.select("center", "node", F.array_contains("fresh", F.col("node")).alias("fresh"))
    return _members(lists, held, "fresh", "floor").mapInArrow(compare, PAIRS)


def build_graph(vectors: DataFrame, dims: int, count: int, group: int = GROUP) -> DataFrame:
    """``node, near`` for the vectors ``node, vector`` numbered from 0."""
    graph = stored(first_neighbours(vectors, dims, count, group).withColumn("fresh", F.col("near.id")), "graph")
    changed = count * NEIGHBOURS
    while changed > SETTLED * count * NEIGHBOURS:
        # Being near is mutual: a node also gets those that have found it.
        known = _pairs(graph)
        mutual = known.select(F.col("near").alias("node"), F.col("node").alias("near"), "score")
        better = nearest(known.union(mutual).union(compare_neighbours(graph, vectors, dims)), NEIGHBOURS)
        old = graph.select("node", F.col("near.id").alias("old"))
        fresh = F.array_except("near.id", F.coalesce("old", F.array().cast("array<long>")))
        graph = stored(better.join(old, "node", "left").select("node", "near", fresh.alias("fresh")), "graph")
        changed = graph.agg(F.coalesce(F.sum(F.size("fresh")), F.lit(0))).first()[0]
    return graph.select("node", "near")


def search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, dims: int) -> DataFrame:
    """Walks the graph from each query's own neighbours; ``node, near``."""

    def halve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = [x.tobytes() for x in _floats(batch.column("vector"), dims).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(small, pa.binary())], ["node", "vector"])

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            sizes, members = _opened(batch.column("members"))
            row = np.repeat(np.arange(len(sizes)), sizes)
            values = np.frombuffer(b"".join(members["vector"].to_pylist()), np.float16).reshape(-1, dims).astype(np.float32)
            scores = np.einsum("ij,ij->i", _floats(batch.column("vector"), dims)[row], values)
            near, nodes = members["node"].to_numpy(), batch.column("node").to_numpy()[row]
            good = (scores > batch.column("floor").to_numpy()[row]) & (near != nodes)
            yield pa.RecordBatch.from_pydict({"node": nodes[good], "near": near[good], "score": scores[good]})

    # What a query sees when it looks at a node: the node's neighbours.
    views = stored(_members(_pairs(graph).select(F.col("node").alias("center"), F.col("near").alias("node")), vectors.mapInArrow(halve, "node long, vector binary")), "views")
    asked = vectors.join(queries, "node", "left_semi")
    found = stored(graph.join(queries, "node", "left_semi").withColumn("seen", F.array().cast("array<long>")), "search")
    floor = F.when(F.size("near") >= BEAM, F.element_at("near", -1)["score"]).otherwise(F.lit(float("-inf"))).cast("float")
    while True:
        next_ones = F.slice(F.array_except("near.id", "seen"), 1, LOOKED_AT)
        steps = found.select("node", floor.alias("floor"), next_ones.alias("next")).where("size(next) > 0")
        if steps.isEmpty():
            return found.select("node", "near")
        looks = steps.join(asked, "node").select("node", "floor", "vector", F.explode("next").alias("center"))
        nearer = looks.join(views, "center").select("node", "floor", "vector", "members").mapInArrow(look, PAIRS)
        seen = found.select("node", F.array_union("seen", next_ones).alias("seen"))
        found = stored(nearest(_pairs(found).union(nearer), BEAM).join(seen, "node"), "search")


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, group: int = GROUP) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``table`` (``vec_id,
    embedding``) where ``is_query`` holds, the ``k`` (at most ``NEIGHBOURS``)
    other vectors with the largest inner product, ties to the smaller vec_id.

    Vectors that are null, zero, hold null or non-finite components, or have
    another length than most, take no part.  A repeated vec_id stands for one
    vector.  Up to ``group`` distinct vectors the result is exact.
    """
    usable = stored(usable_vectors(table).groupBy("vec_id").agg(F.min(F.struct("dims", "vector")).alias("one")).select("vec_id", "one.*"), "vectors")
    common = usable.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = common["dims"]

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = [x.tobytes() for x in matrix(batch.column("vector"), dims).astype(np.float32)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(small, pa.binary())], ["node", "vector"])

    def rescore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (matrix(batch.column("one"), dims) * matrix(batch.column("other"), dims)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("near"), batch.column("first"), pa.array(scores)], ["node", "near", "first", "score"])

    usable = usable.where(F.col("dims") == dims).select("vec_id", "vector")
    distinct = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("first")).withColumn("all", F.lit(0)), "distinct-vectors")
    nodes = stored(running_total(distinct, ["all"], ["first"], F.lit(1), "node").select("node", "first", "vector"), "nodes")
    named = stored(usable.join(nodes.select("node", "vector"), "vector").select("vec_id", "node"), "node-names")
    vectors = stored(nodes.select("node", "vector").mapInArrow(shorten, "node long, vector binary"), "short-vectors")
    asked = named.where(is_query).select(F.col("vec_id").alias("query_id"), "node")
    queries = stored(asked.select("node").distinct(), "queries")
    found = _pairs(search(queries, build_graph(vectors, dims, nodes.count(), group), vectors, dims)).select("node", "near")
    # Copies of the query's own vector are near it as well.
    found = found.union(queries.select("node", F.col("node").alias("near")))
    exact = found.join(nodes.select("node", F.col("vector").alias("one")), "node").join(nodes.select(F.col("node").alias("near"), "first", F.col("vector").alias("other")), "near")
    scored = exact.select("node", "near", "first", "one", "other").mapInArrow(rescore, "node long, near long, first long, score double")
    # One more vector, and one more copy of each, than asked for: the query may be among them.
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "first"))
    scored = scored.withColumn("place", place).where(F.col("place") <= k + 1).select("node", "near", "score")
    copy = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    copies = named.withColumn("copy", copy).where(F.col("copy") <= k + 1).select(F.col("node").alias("near"), "vec_id")
    pairs = asked.join(scored, "node").join(copies, "near").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
