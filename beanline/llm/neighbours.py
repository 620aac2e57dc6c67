"""Nearest vectors by cosine, through a neighbour graph built by NN-descent.

Equal vectors are one node. First neighbours come from comparing short stretches of nodes in a few
random orders that keep similar vectors close. NN-descent then improves the graph: neighbours of one
node are probably neighbours of each other, so each round brings the neighbours of every node
together by a join, compares them and keeps the best for each. A search starts at a query's own node
and expands the nearest nodes found so far until a round finds nothing nearer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from beanline.sources import write_intermediate

NEAREST = 5
NEIGHBOURS = 28  # of each node in the graph
ORDERS, STRETCH = 4, 512  # random orders for the first neighbours, and nodes compared in one go
MOST_ROUNDS, LEAST_GAIN = 12, 0.002  # NN-descent ends when the mean score gains less
NEW_EACH = 6  # new neighbours that one meeting proposes to a node at most; the next round has more
SEARCH_WIDTH, EXPANDED = 256, 64  # nodes a search keeps, and expands in one step
MOST_STEPS = 12

_EDGE = "node BIGINT, neighbour BIGINT, score DOUBLE"


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector at length 1 in half precision, enough to choose candidates by."""
    for batch in batches:
        column = batch["embedding"]
        rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
        size = np.abs(rows).max(axis=1, keepdims=True)  # first, so that squares stay in range
        rows = rows / size / np.linalg.norm(rows / size, axis=1, keepdims=True)
        yield batch.append_column("unit", pa.array([r.tobytes() for r in rows.astype(np.float16)], pa.binary()))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that are not all 0, of the usual length."""
    v = F.col("embedding")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = vectors.select(F.col("vec_id").cast("bigint"), v.cast("array<float>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & ~F.exists(v, bad) & F.exists(v, lambda x: x != 0))
    usual = good.agg(F.mode(F.size("embedding"), True)).first()[0]
    return good.where(F.size("embedding") == F.lit(usual))


def _best(df: DataFrame, keys: list[str], count: int, name: str = "neighbour") -> DataFrame:
    """The ``count`` rows of highest score per key; Spark drops most others before it shuffles."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), name))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= count).drop("_rank")


def _nearest_edges(edges: DataFrame) -> DataFrame:
    """The best neighbours of every node, repeated edges counted once. Dealing rows out by node serves
    both steps with one shuffle."""
    return _best(edges.repartition("node").dropDuplicates(["node", "neighbour"]), ["node"], NEIGHBOURS)


def distinct_nodes(vectors: DataFrame) -> DataFrame:
    """``node`` (smallest id), ``embedding``, its ``unit`` vector and ``ids``, the smallest ids with
    this vector: one more than a search returns, so that enough remain without the query's own."""
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = vectors.withColumn("_rank", rank).where(F.col("_rank") <= NEAREST + 1)
    return first.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(F.col("ids")[0].alias("node"), "embedding", "ids").mapInArrow(
        _unit_vectors, "node BIGINT, embedding ARRAY<FLOAT>, ids ARRAY<BIGINT>, unit BINARY")


def _top_pairs(nodes: np.ndarray, unit: np.ndarray, count: int, floor: np.ndarray | None = None) -> list[np.ndarray]:
    """For each node of a group, its best others: nodes, neighbours, scores."""
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    count = min(count, len(nodes) - 1)
    if count < 1:
        return [nodes[:0], nodes[:0], np.zeros(0)]
    best = np.argpartition(scores, -count, axis=1)[:, -count:] if count < len(nodes) - 1 else np.argsort(scores, axis=1)[:, 1:]
    row = np.repeat(np.arange(len(nodes)), count)
    column = best.ravel()
    keep = scores[row, column] > (-2 if floor is None else floor[row])
    row, column = row[keep], column[keep]
    return [nodes[row], nodes[column], scores[row, column].astype(np.float64)]


def _edges(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["node", "neighbour", "score"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, unit = batch["node"].to_numpy(), _matrix(batch["unit"])
        count = max(1, round(len(nodes) / STRETCH))
        for part in np.array_split(np.arange(len(nodes)), count):
            if len(part) > 1:
                yield _edges([_top_pairs(nodes[part], unit[part], NEIGHBOURS)])


def _coder(seed: int, size: int) -> Callable:
    """Sides of random planes as one number: near vectors differ in few and mostly late bits."""
    planes = np.random.default_rng(seed).normal(size=(size, 16)).astype(np.float32)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (_matrix(batch["unit"]) @ planes > 0) @ (1 << np.arange(15, -1, -1))
            yield batch.append_column("code", pa.array(sides, pa.int64()))

    return code


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the nodes that each ``host`` brings together; rows come in order of hosts."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        hosts = batch["host"].to_numpy()
        starts = np.flatnonzero(np.append(True, hosts[1:] != hosts[:-1])) if len(hosts) else np.zeros(1, int)
        held = batch.slice(int(starts[-1]))
        if len(starts) > 1:
            yield _met(batch.slice(0, int(starts[-1])), starts)
    if held is not None and len(held):
        yield _met(held, np.array([0, len(held)]))


def _met(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    nodes, floor, unit = batch["node"].to_numpy(), batch["floor"].to_numpy(), _matrix(batch["unit"])
    return _edges([_top_pairs(nodes[a:b], unit[a:b], NEW_EACH, floor[a:b]) for a, b in zip(starts, starts[1:])])


def _both_ways(graph: DataFrame) -> DataFrame:
    """Each node with its neighbours and with the nearest nodes that count it among theirs."""
    back = graph.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"), "score")
    return graph.select("node", "neighbour").union(_best(back, ["node"], NEIGHBOURS).select("node", "neighbour")).distinct()


def build_graph(nodes: DataFrame) -> DataFrame:
    """``node``, ``neighbour`` and ``score`` for about :data:`NEIGHBOURS` neighbours of every node."""
    size = nodes.select(F.size("embedding")).first()
    found = None
    for seed in range(ORDERS if size else 0):
        coded = nodes.select("node", "unit").mapInArrow(_coder(seed, size[0]), "node BIGINT, unit BINARY, code BIGINT")
        some = coded.repartitionByRange("code").sortWithinPartitions("code", "node").mapInArrow(_stretches, _EDGE)
        found = some if found is None else found.union(some)
    if found is None:
        return nodes.sparkSession.createDataFrame([], _EDGE)
    graph = write_intermediate(_nearest_edges(found), "graph")
    mean = lambda: graph.agg(F.avg("score")).first()[0] or 0.0
    last = mean()
    for _ in range(MOST_ROUNDS):
        # A node meets its neighbours' other neighbours, and the nearest nodes that name it theirs.
        guests = _both_ways(graph).toDF("host", "node")
        floors = graph.groupBy("node").agg(F.min("score").cast("float").alias("floor"))
        known = nodes.select("node", "unit").join(floors, "node")
        new = (guests.join(known, "node").repartition("host").sortWithinPartitions("host").mapInArrow(_meetings, _EDGE))
        graph = write_intermediate(_nearest_edges(graph.union(new)), "graph")
        now = mean()
        if now - last < LEAST_GAIN:
            break
        last = now
    return graph


def _cosine(a, b):
    """Cosine in double precision."""
    wide = lambda v: v.cast("array<double>")
    dot = lambda x, y: F.aggregate(F.zip_with(wide(x), wide(y), lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = (_matrix(batch["asked"]) * _matrix(batch["unit"])).sum(axis=1) if len(batch) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([batch["query"], batch["neighbour"], pa.array(score.astype(np.float64))], names=["query", "neighbour", "score"])


def search_graph(queries: DataFrame, nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """``query``, ``neighbour`` and the cosine ``score`` of the nearest nodes that a greedy search finds
    for each node in ``queries`` (``query``), that node itself among them."""
    units = nodes.select(F.col("node").alias("neighbour"), "unit")
    asked = write_intermediate(queries.join(nodes.select(F.col("node").alias("query"), F.col("unit").alias("asked")), "query"), "queries")

    def scored(pairs: DataFrame) -> DataFrame:
        both = pairs.join(units, "neighbour").join(asked, "query").select("query", "neighbour", "asked", "unit")
        return both.mapInArrow(_scores, "query BIGINT, neighbour BIGINT, score DOUBLE").withColumn("expanded", F.lit(False))

    def ranked(rows: DataFrame) -> DataFrame:
        """The nearest nodes of each search, and which of them are ``due`` to be expanded next."""
        order = [F.desc("score"), F.col("neighbour")]
        waiting = F.row_number().over(Window.partitionBy("query", "expanded").orderBy(*order))
        nearest = rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
        return nearest.where(F.col("rank") <= SEARCH_WIDTH).withColumn("due", ~F.col("expanded") & (waiting <= EXPANDED))

    links = write_intermediate(_both_ways(graph).toDF("node", "next"), "links")
    found = write_intermediate(ranked(scored(queries.select("query", F.col("query").alias("neighbour")))), "search")
    best = F.col("rank") <= 4 * NEAREST
    for _ in range(MOST_STEPS):
        if found.where(best & F.col("due")).isEmpty():  # the nearest results have all been expanded
            break
        reached = (found.where("due").join(links, F.col("neighbour") == F.col("node"))
                   .select("query", F.col("next").alias("neighbour")).distinct())
        new = scored(reached.join(found, ["query", "neighbour"], "left_anti"))
        done = found.select("query", "neighbour", "score", (F.col("expanded") | F.col("due")).alias("expanded"))
        found = write_intermediate(ranked(done.union(new)), "search")
    # Candidates were compared in half precision; the best are scored on the vectors themselves.
    vector = nodes.select("node", "embedding")
    first = found.where(best).join(vector, F.col("neighbour") == F.col("node")).drop("node").withColumnRenamed("embedding", "_found")
    return (first.join(vector, F.col("query") == F.col("node"))
            .select("query", "neighbour", _cosine(F.col("embedding"), F.col("_found")).alias("score")))


def nearest_neighbours(vectors: DataFrame, is_query, count: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` (up to :data:`NEAREST`) nearest
    other rows of ``vectors`` (``vec_id``, ``embedding``) found for each row where ``is_query`` holds.

    Equal scores are ranked by ``vec_id``. Rows without an id, null vectors, zero vectors, vectors
    with null or non-finite numbers and those of an unusual length take no part."""
    usable = write_intermediate(usable_vectors(vectors), "vectors")
    nodes = write_intermediate(distinct_nodes(usable), "nodes")
    asked = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").join(nodes.select("node", "embedding"), "embedding")
    asked = write_intermediate(asked, "queries")
    queries = asked.select(F.col("node").alias("query")).distinct()
    found = search_graph(queries, nodes, build_graph(nodes))
    ids = nodes.select(F.col("node").alias("neighbour"), F.explode("ids").alias("vec_id"))
    # Per distinct query vector one id more than needed, in case the query itself is among them.
    lists = write_intermediate(_best(_best(found, ["query"], count + 1).join(ids, "neighbour"), ["query"], count + 1, "vec_id"), "found")
    others = asked.select("query_id", F.col("node").alias("query")).join(lists, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest other ``embeddings`` of every row whose ``vec_id`` is divisible by 50."""
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
