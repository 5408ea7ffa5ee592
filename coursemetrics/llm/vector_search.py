"""Approximate nearest neighbours by scanning dimensions adaptively.

Vectors are dealt to lists by their nearest centroid, and a query probes the lists nearest to
it. All vectors are rotated at random, so that the first dimensions of a difference tell about
its whole length. Within a list, distances grow one block of dimensions at a time, and after
each block a hypothesis test drops the candidates that are most unlikely to come among the k
nearest found so far. The distances of those that remain are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of a list, and queries to it, that one task takes at a time; larger lists are split.
PART_ROWS, PART_QUERIES = 20_000, 2_000
_BLOCK = 16
#: Slack of the test: higher values drop fewer candidates.
_SLACK = 2.1


def usable(vector_col: str) -> Column:
    """Whether a vector has a direction: not NULL or zero, all components finite numbers."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _nearest(rows: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    gap = (centroids ** 2).sum(axis=1) - 2 * rows @ centroids.T
    return np.argpartition(gap, n - 1, axis=1)[:, :n] if n < len(centroids) else np.argsort(gap, axis=1)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids by k-means from random rows."""
    centroids = sample[np.random.default_rng(5).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        own = _nearest(sample, centroids, 1)[:, 0]
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def probes_for(sample: np.ndarray, centroids: np.ndarray, k: int, recall: float) -> int:
    """How many lists hold the share ``recall`` of the k nearest of 200 rows, drawn at random.

    Neighbours within a sample lie farther away than in the whole table, so the number errs on
    the high side.
    """
    own = _nearest(sample, centroids, 1)[:, 0]
    chosen = np.random.default_rng(11).permutation(len(sample))[:200]
    asked = sample[chosen]
    gaps = (centroids ** 2).sum(axis=1) - 2 * asked @ centroids.T
    places = np.argsort(np.argsort(gaps, axis=1), axis=1)
    distances = (sample ** 2).sum(axis=1) - 2 * asked @ sample.T
    distances[np.arange(len(asked)), chosen] = np.inf
    near = np.argsort(distances, axis=1)[:, :k]
    needed = np.take_along_axis(places, own[near], axis=1)
    return int(np.quantile(needed, recall, method="higher")) + 1


def lists_to_probe(rows: np.ndarray, centroids: np.ndarray, probes: int, held: np.ndarray,
                   k: int) -> list[np.ndarray]:
    """For each row the ``probes`` nearest lists, and further ones until they hold k other ids.

    ``held`` is the number of ids in each list.
    """
    near = list(_nearest(rows, centroids, probes))
    for i in np.flatnonzero([held[lists].sum() <= k for lists in near]):
        order = _nearest(rows[i:i + 1], centroids, len(centroids))[0]
        near[i] = order[:np.searchsorted(held[order].cumsum(), k + 1) + 1]
    return near


def scan(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int,
         rotation: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the nearest rows of k ids other than its own: (query, rows, distances)."""
    turned, asked = rows @ rotation, queries @ rotation
    width = rows.shape[1]
    for q in range(len(queries)):
        best, reach = (np.zeros(0, np.int64), np.zeros(0)), np.inf
        for start in range(0, len(rows), 2048):
            alive = start + np.flatnonzero(ids[start:start + 2048] != own[q])
            partial = np.zeros(len(alive))
            for d in range(0, width, _BLOCK):
                partial += ((turned[alive, d:d + _BLOCK] - asked[q, d:d + _BLOCK]) ** 2).sum(axis=1)
                seen = min(d + _BLOCK, width)
                if seen < width and reach < np.inf:
                    likely = partial * (width / seen) <= reach * (1 + _SLACK / np.sqrt(seen)) ** 2
                    alive, partial = alive[likely], partial[likely]
            exact = np.sqrt(((rows[alive] - queries[q]) ** 2).sum(axis=1))
            at, distance = np.concatenate([best[0], alive]), np.concatenate([best[1], exact])
            order = np.lexsort((ids[at], distance))
            order = order[np.sort(np.unique(ids[at[order]], return_index=True)[1])[:k]]
            best = at[order], distance[order]
            if len(order) == k:
                reach = distance[order[-1]] ** 2
        yield q, *best


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", lists: int | None = None, recall: float = 0.97,
                       sample_rows: int = 20_000) -> DataFrame:
    """The k nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. Queries
    are the rows where ``is_query`` holds. Every usable vector is indexed; centroids, and the
    number of lists to probe for the share ``recall`` of the true neighbours, are fitted on
    about ``sample_rows`` of them. Vectors that are not usable, have no id or another number
    of dimensions than most take no part; repeats of an id count once, at their least distance.
    A query has fewer than k neighbours only if the table has fewer other ids.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(usable(vector_col) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                    is_query.alias("asks")))
    widths = rows.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == most["width"])
    lists = lists or int(np.clip(np.sqrt(most["n"]) / 2, 1, 4096))
    picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30) < sample_rows / most["n"]
    sample = rows.where(picked).select("v").toPandas()["v"]
    sample = np.stack(sample) if len(sample) else np.zeros((1, most["width"]))
    centroids = fit_centroids(sample, lists)
    probes = probes_for(sample, centroids, k, recall)
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((most["width"],) * 2))[0]

    def listed(choose):
        @F.arrow_udf("array<int>")
        def told(vs: pa.Array) -> pa.Array:
            flat = vs.flatten().to_numpy(zero_copy_only=False).reshape(len(vs), -1)
            return pa.array([x.astype(np.int32) for x in choose(flat)] if len(vs) else [], pa.list_(pa.int32()))
        return told("v")

    dealt = rows.withColumn("list", F.element_at(listed(lambda v: _nearest(v, centroids, 1)), 1))
    # An id with vectors in several lists counts in one of them only.
    held_ids = np.zeros(len(centroids), np.int64)
    for r in dealt.groupBy("id").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        held_ids[r["list"]] = r["count"]
    asked = rows.where("asks").select(
        "id", "v", F.explode(listed(lambda v: lists_to_probe(v, centroids, probes, held_ids, k))).alias("list"))
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    groups = F.ceil(F.col("n_asked") / PART_QUERIES).cast("int")
    sizes = (dealt.groupBy("list").agg(F.count("*").alias("n"))
             .join(asked.groupBy("list").agg(F.count("*").alias("n_asked")), "list")
             .select("list", parts.alias("parts"), groups.alias("groups")))
    # One row per list, at most 4096 of them.
    split = {r["list"]: (r["parts"], r["groups"]) for r in sizes.collect()}
    if not split:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    of = F.create_map(*[x for name, n in split.items() for x in (F.lit(name), F.array(*map(F.lit, n)))])
    n = of[F.col("list")]
    held = dealt.where(n.isNotNull()).select(
        "id", "v", "list", F.pmod(F.xxhash64("id"), n[0]).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), n[1] - 1)).alias("group"))
    sent = asked.where(n.isNotNull()).select(
        "id", "v", "list", F.explode(F.sequence(F.lit(0), n[0] - 1)).alias("part"),
        F.pmod(F.xxhash64("id"), n[1]).cast("int").alias("group"))

    def searched(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(held):
            own, ids = queries["id"].to_numpy(), held["id"].to_numpy()
            for q, at, distance in scan(np.stack(queries["v"]), np.stack(held["v"]), ids, own, k, rotation):
                found.append((np.full(len(at), own[q]), ids[at], distance))
        query, vec, score = map(np.concatenate, zip(*found))
        return pd.DataFrame({"query_id": query, "vec_id": vec, "score": score})

    keys = ["list", "part", "group"]
    near = (sent.groupBy(*keys).cogroup(held.groupBy(*keys))
            .applyInPandas(searched, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
