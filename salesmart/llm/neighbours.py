"""Approximate nearest neighbours by inner product on robust-pruned graphs.

Vectors are dealt over shards, and each shard gets a directed graph: a greedy
search from the entry proposes neighbours for each new vector, and relaxed
distance pruning keeps those that lead in different directions.  Queries walk
every shard's graph with a beam, and the shards' finds are merged by exact score.

Graphs are built on directions alone, since a few long vectors would otherwise
hide the differences of all others.  A shard holds vectors of about one length, so
the nearest directions in it have the largest products, too.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.session import checkpoint_root

#: Vectors of a shard, and queries that walk it in one task.
SHARD_ROWS, BLOCK_QUERIES = 10_000, 20_000
#: Edges of a node, width of the beam, and how much farther a detour may be to replace an edge.
DEGREE, BEAM, RELAXED = 32, 96, 1.2
#: The longest vector of a shard is at most about this many times as long as the shortest.
LENGTH_RANGE = 1.25
#: Nodes widened at each step of a walk, and walks made side by side.
WIDENED, SIDE_BY_SIDE = 4, 512


def _distances(points: np.ndarray, norms: np.ndarray, queries: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Squared distance (less the query's norm) from each query to its own row of places."""
    products = np.matmul(points[places], queries[:, :, None])[:, :, 0]
    return norms[places] - 2 * products


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int = BEAM
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes that a walk from node 0 finds for each query, nearest first (-1: none)."""
    n, count = len(points), len(queries)
    norms = np.einsum("nd,nd->n", points, points)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, n + 1), dtype=bool)
    seen[:, [0, n]] = True
    places = np.full((count, beam), n)
    far = np.full((count, beam), np.inf, dtype=points.dtype)
    places[:, 0] = 0
    far[:, 0] = _distances(points, norms, queries, np.zeros((count, 1), np.int64))[:, 0]
    fresh = places < n
    while fresh.any():
        order = np.argsort(np.where(fresh, far, np.inf), axis=1, kind="stable")[:, :WIDENED]
        chosen = np.where(fresh[rows, order], places[rows, order], n)
        fresh[rows, order] = False
        found = np.where(chosen[:, :, None] < n, edges[np.minimum(chosen, n - 1)], n).reshape(count, -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        found[seen[rows, found]] = n
        seen[rows, found] = True
        away = np.where(found < n, _distances(points, norms, queries, np.minimum(found, n - 1)), np.inf)
        places, far = np.concatenate([places, found], axis=1), np.concatenate([far, away], axis=1)
        fresh = np.concatenate([fresh, found < n], axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        places, far, fresh = places[rows, order], far[rows, order], fresh[rows, order]
    return np.where(places < n, places, -1), far


def _pruned(points: np.ndarray, own: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Keep for each node of ``own`` up to DEGREE proposed neighbours that no kept one stands in for."""
    n, count = len(points), len(own)
    rows = np.arange(count)[:, None]
    proposed = np.sort(np.where((proposed < 0) | (proposed == own[:, None]), n, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = n
    near = points[np.minimum(proposed, n - 1)]
    gaps = near - points[own][:, None]
    away = np.where(proposed < n, np.einsum("bcd,bcd->bc", gaps, gaps), np.inf)
    order = np.argsort(away, axis=1, kind="stable")
    proposed, away, near = proposed[rows, order], away[rows, order], near[rows, order]
    squares = np.einsum("bcd,bcd->bc", near, near)
    between = squares[:, :, None] + squares[:, None] - 2 * np.matmul(near, near.transpose(0, 2, 1))
    alive, kept = np.isfinite(away), np.full((count, DEGREE), n)
    number = np.zeros(count, dtype=np.int64)
    for k in range(proposed.shape[1]):
        taken = np.flatnonzero(alive[:, k] & (number < DEGREE))
        kept[taken, number[taken]] = proposed[taken, k]
        number[taken] += 1
        alive[taken] &= RELAXED**2 * between[taken, k] > away[taken]
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Out-edges of every node (``len(points)`` where there are fewer than DEGREE).

    Nodes join in growing batches; each batch searches the graph built before it.
    """
    n = len(points)
    edges = np.full((n, DEGREE), n)
    done = min(n, 2 * DEGREE)
    first = np.arange(done)
    edges[:done] = _pruned(points, first, np.tile(first, (done, 1)))
    while done < n:
        batch = np.arange(done, min(n, done + min(done, SIDE_BY_SIDE)))
        graph = np.where(edges[:done] < n, edges[:done], done)
        proposed, _ = beam_search(points[:done], graph, points[batch], beam=BEAM // 2)
        # The batch's nodes can be each other's nearest, too.
        inner = points[batch] @ points[batch].T
        squares = np.einsum("bd,bd->b", points[batch], points[batch])
        mates = batch[np.argsort(squares[None] - 2 * inner, axis=1)[:, : DEGREE // 2]]
        edges[batch] = _pruned(points, batch, np.concatenate([proposed, mates], axis=1))
        done = batch[-1] + 1

        sources, targets = np.repeat(batch, DEGREE), edges[batch].ravel()
        real = targets < n
        order = np.argsort(targets[real], kind="stable")
        sources, targets = sources[real][order], targets[real][order]
        nodes, starts, sizes = np.unique(targets, return_index=True, return_counts=True)
        # Many new nodes may name one neighbour: it takes them in turns of DEGREE.
        for turn in range(0, sizes.max(initial=0), DEGREE):
            some = sizes > turn
            at = starts[some][:, None] + turn + np.arange(DEGREE)
            inside = at < (starts + sizes)[some][:, None]
            back = np.where(inside, sources[np.minimum(at, len(sources) - 1)], -1)
            known = edges[nodes[some]]
            edges[nodes[some]] = _pruned(points, nodes[some], np.concatenate([np.where(known < n, known, -1), back], 1))
    return edges


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to length 1."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _length_band() -> Column:
    """A whole number that is the same for vectors of about one length; that of length 1 is 0."""
    largest = F.array_max(F.transform("embedding", F.abs))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    return F.round((F.log(largest) + F.log(squares) / 2) / math.log(LENGTH_RANGE)).cast("int")


def _each_below(number: Column) -> Column:
    """One row for each of 0 to ``number`` - 1."""
    return F.explode(F.sequence(F.lit(0), number - 1))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _graph_of_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("first_id")
    edges = build_graph(_directions(_matrix(shard["embedding"])))
    names = ["size", "band", "shard", "place", "embedding", "vec_ids", "edges"]
    columns = [
        shard["size"],
        shard["band"],
        shard["shard"],
        pa.array(np.arange(len(shard))),
        shard["embedding"].cast(pa.list_(pa.float64())),
        shard["vec_ids"].cast(pa.list_(pa.int64())),
        pa.array(list(edges), pa.list_(pa.int64())),
    ]
    return pa.table(columns, names=names)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each row that ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score (in double precision on
    the vectors as given), ties to the smaller vec_id.  Vectors that are null,
    zero or hold null or non-finite components take no part; vectors are compared
    with those of their own length only.  Copies share one node, so a vector that
    many rows hold costs no more than another; repeated rows count once.  All
    rows are indexed; the walk is approximate.
    """
    checkpoint_root(vectors.sparkSession)
    plain = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(plain & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    held = usable.withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1)
    nodes = held.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("vec_ids"))
    nodes = nodes.select(
        F.size("embedding").alias("size"), F.get("vec_ids", F.lit(0)).alias("first_id"), "vec_ids",
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).withColumn("band", _length_band()).checkpoint()
    # One row for each length and size of vectors there is.
    shards = nodes.groupBy("size", "band").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    shards = broadcast_if_small(shards.checkpoint())
    asked = usable.filter(queries).distinct()
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    graph_schema = (
        "size int, band int, shard int, place long, embedding array<double>, vec_ids array<long>, edges array<long>"
    )
    shard = F.pmod(F.xxhash64("first_id"), F.col("shards")).cast("int")
    dealt = nodes.join(shards, ["size", "band"]).withColumn("shard", shard).drop("shards")
    graphs = dealt.groupBy("size", "band", "shard").applyInArrow(_graph_of_shard, graph_schema).checkpoint()

    walked = graphs.withColumn("block", _each_below(F.lit(blocks)))
    asked = asked.select(
        F.size("embedding").alias("size"), F.col("vec_id").alias("query_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
    ).join(shards, "size").withColumn("shard", _each_below(F.col("shards"))).drop("shards")

    def walk(graph: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(graph) and len(asked):
            graph = graph.sort_by("place")
            stored, edges = _matrix(graph["embedding"]), _matrix(graph["edges"]).astype(np.int64)
            points, wanted = _directions(stored), _matrix(asked["embedding"])
            ids = graph["vec_ids"].to_pylist()
            for start in range(0, len(asked), SIDE_BY_SIDE):
                some = wanted[start : start + SIDE_BY_SIDE]
                places, _ = beam_search(points, edges, _directions(some), beam=max(BEAM, 2 * k))
                scores = np.einsum("qkd,qd->qk", stored[places], some)
                scores[places < 0] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                for query_id, row, order, score in zip(
                    asked["query_id"].to_pylist()[start : start + SIDE_BY_SIDE], places, best, scores, strict=True
                ):
                    found += [
                        (query_id, vec_id, float(score[c]))
                        for c in order if row[c] >= 0 for vec_id in ids[row[c]] if vec_id != query_id
                    ]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    keys = ("size", "band", "shard", "block")
    pairs = walked.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        walk, "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
