"""Approximate nearest neighbours by inner product over robust-pruned directed graphs.

Vectors are dealt to shards of bounded size.  In each shard nodes enter the graph
in growing batches, longest vectors first: a beam search over the nodes already there
proposes neighbours, and pruning drops those that a closer kept neighbour leads to,
with some slack so that long edges survive.  Edges join vectors of similar direction,
whatever their lengths; the search follows them by inner product.  Every query then
searches every shard, and the best of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.staging import stage

NEIGHBOURS = 20
#: Vectors per graph, queries per search task, edges per node, and the slack of pruning.
SHARD_ROWS, QUERY_ROWS, DEGREE, SLACK = 10_000, 20_000, 32, 1.2
#: Beam widths: to build a graph, and to search it for queries.
BEAM, SEARCH_BEAM = 80, 160
BATCH = 512


def beam_search(points: np.ndarray, norms: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, width: int):
    """Indexes and squared distances (less the query's norm) of the ``width`` nearest nodes found, nearest first; -1 pads."""
    n = len(queries)
    nodes = np.full((n, width), -1, np.int32)
    far = np.full((n, width), np.inf, np.float32)
    opened = np.zeros((n, width), bool)
    nodes[:, 0] = start
    far[:, 0] = norms[start] - 2 * queries @ points[start]
    active = np.arange(n)
    while len(active):
        waiting = (nodes[active] >= 0) & ~opened[active]
        some = waiting.any(axis=1)
        active, first = active[some], waiting[some].argmax(axis=1)
        if not len(active):
            break
        opened[active, first] = True
        near = graph[nodes[active, first]]
        distance = norms[near] - 2 * np.matmul(points[near], queries[active][:, :, None])[:, :, 0]
        known = (near[:, :, None] == nodes[active][:, None, :]).any(axis=2)
        distance[known | (near < 0)] = np.inf
        all_far = np.concatenate([far[active], distance], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        far[active] = np.take_along_axis(all_far, order, axis=1)
        merged = np.take_along_axis(np.concatenate([nodes[active], near], axis=1), order, axis=1)
        nodes[active] = np.where(np.isfinite(far[active]), merged, -1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], np.zeros_like(near, bool)], axis=1), order, axis=1)
    return nodes, far


def prune(points: np.ndarray, norms: np.ndarray, owners: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours for each owner from its options (-1 pads)."""
    options = np.where(options == owners[:, None], -1, options)
    at = points[options]
    to_owner = norms[options] + norms[owners][:, None] - 2 * np.matmul(at, points[owners][:, :, None])[:, :, 0]
    to_owner = np.where(options < 0, np.inf, np.maximum(to_owner, 0))
    between = norms[options][:, :, None] + norms[options][:, None, :] - 2 * np.matmul(at, at.transpose(0, 2, 1))
    kept = np.full((len(owners), DEGREE), -1, np.int32)
    rows = np.arange(len(owners))
    for i in range(DEGREE):
        best = to_owner.argmin(axis=1)
        found = np.isfinite(to_owner[rows, best])
        if not found.any():
            break
        kept[found, i] = options[rows, best][found]
        to_owner[(SLACK**2 * between[rows, best] <= to_owner) & found[:, None]] = np.inf
        to_owner[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Out-edges of every point (-1 pads); node 0 is where searches start."""
    norms = (points**2).sum(axis=1)
    graph = np.full((len(points), DEGREE), -1, np.int32)
    done = 1
    while done < len(points):
        batch = np.arange(done, min(len(points), 2 * done, done + BATCH))
        options, _ = beam_search(points, norms, graph, 0, points[batch], BEAM)
        graph[batch] = prune(points, norms, batch, options)
        owner, target = np.repeat(batch, DEGREE), graph[batch].ravel()
        owner, target = owner[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        owner, target = owner[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        for at in range(0, int(place.max(initial=-1)) + 1, DEGREE):
            now = (place >= at) & (place < at + DEGREE)
            nodes, row = np.unique(target[now], return_inverse=True)
            back = np.full((len(nodes), 2 * DEGREE), -1, np.int32)
            back[:, :DEGREE] = graph[nodes]
            back[row, DEGREE + place[now] - at] = owner[now]
            for part in range(0, len(nodes), BATCH):
                some = slice(part, part + BATCH)
                graph[nodes[some]] = prune(points, norms, nodes[some], back[some])
        done = batch[-1] + 1
    return graph


def usable(vector: str):
    """True for vectors that have a direction: no NULL or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = NEIGHBOURS
) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each of ``queries``: query_id, rank, id, score.

    Score is the inner product in double precision; ties go to the smaller id,
    and a query never finds its own id.  Vectors that are NULL, zero or hold NULL
    or non-finite components take no part, nor do rows without an id; vectors are
    compared with those of equal length.  Equal vectors are one node of the graph,
    which holds as many of their smallest ids as a result can need.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & usable("vector")
    )
    smallest = Window.partitionBy("vector").orderBy("id")
    nodes = clean(vectors).distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    nodes = stage(nodes.groupBy("vector").agg(F.collect_list("id").alias("ids")).withColumn("dims", F.size("vector")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_ROWS))
    kind = vectors.schema[id_column].dataType.simpleString()

    def index(group: pd.DataFrame) -> pd.DataFrame:
        units, lengths = _directions(np.stack(group["vector"]))
        order = np.argsort(-lengths, kind="stable")
        return group.iloc[order].assign(node=range(len(group)), edges=list(build_graph(units[order])))

    graphs = stage(
        nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
        .groupBy("dims", "shard")
        .applyInPandas(index, f"vector array<double>, ids array<{kind}>, dims int, shard int, node int, edges array<int>"),
        "graphs",
    )
    asked = clean(queries).withColumn("dims", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = _search(graph.sort_values("node"), asked, k) if len(graph) and len(asked) else []
        return pd.DataFrame(rows, columns=["query_id", "id", "score"])

    keys = ["dims", "shard", "block"]
    found = graphs.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, f"query_id {kind}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, and their lengths relative to the largest component of all."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    lengths = np.sqrt((scaled**2).sum(axis=1))
    return (scaled / lengths[:, None]).astype(np.float32), lengths * (largest[:, 0] / largest.max())


def _search(graph: pd.DataFrame, asked: pd.DataFrame, k: int) -> Iterator[tuple]:
    vectors, edges, ids = np.stack(graph["vector"]), np.stack(graph["edges"]), graph["ids"].tolist()
    units, lengths = _directions(vectors)
    points = units * lengths[:, None].astype(np.float32)
    # Without the points' norms the search's distance is the inner product alone.
    norms = np.zeros(len(points), np.float32)
    for at in range(0, len(asked), BATCH):
        batch = asked.iloc[at : at + BATCH]
        queries = np.stack(batch["vector"])
        nodes, _ = beam_search(points, norms, edges, 0, _directions(queries)[0], max(SEARCH_BEAM, 2 * k))
        for query_id, query, near in zip(batch["id"], queries, nodes):
            near = near[near >= 0]
            scores = np.einsum("ij,j->i", vectors[near], query)
            hits = ((-s, i) for s, n in zip(scores.tolist(), near) for i in ids[n] if i != query_id)
            yield from ((query_id, i, -s) for s, i in sorted(hits)[:k])
