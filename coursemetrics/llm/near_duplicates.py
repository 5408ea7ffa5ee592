"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are points under the Hamming distance. A vantage-point tree, built from a bounded
sample, cuts them into shards: a point goes left when it lies within a node's radius of its
vantage point, and right when it lies outside or so close inside that a linked point may lie
outside (the triangle inequality bounds how close). So each linked pair meets in some shard.
Each shard searches its own points with the same rule and reports a spanning forest of its
links, which keeps groups of many copies linear in size. Groups are joined across shards by
alternating stars.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.stored import stored

_WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")
#: Fingerprints that a shard holds about, and the sampled ones that decide its borders.
SHARD_ROWS, SHARD_SAMPLE = 16384, 64
#: The tree stops growing here, so the sample stays bounded; larger inputs get larger shards.
MAX_SHARDS = 4096
_LEAF = 1024


def fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles."""
    words = _WORD_BYTES.findall(text.encode("utf-8").lower())
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: str | Column, shingle: int = 3) -> Column:
    """Fingerprint of each text as a long; ASCII letters are lower-cased first. Texts of fewer
    words than a shingle are one shingle; NULL and wordless texts have fingerprint 0."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or "", shingle) for t in texts.to_pylist()], pa.int64())

    return simhash(text)


def _distance(points: np.ndarray, vantage) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _node(points: np.ndarray, reach: int) -> tuple | None:
    """A vantage point and radius that part the points, or None when they stay together."""
    vantage = points[len(points) // 2]
    distances = _distance(points, vantage)
    radius = int(np.median(distances))
    inside, outside = distances <= radius, distances.astype(int) > radius - reach
    shrinks = max(inside.sum(), outside.sum()) < 0.95 * len(points)
    return (vantage, radius, inside, outside) if shrinks else None


def build_tree(sample: np.ndarray, reach: int, leaf: int):
    """Nested (vantage, radius, left, right) nodes; None is a leaf."""
    node = _node(sample, reach) if len(sample) > leaf else None
    if node is None:
        return None
    vantage, radius, inside, _ = node
    return (vantage, radius, build_tree(sample[inside], reach, leaf),
            build_tree(sample[~inside], reach, leaf))


def shards_of(tree, points: np.ndarray, reach: int, name: int = 1):
    """The shards that must see each point: pairs of shard name and points."""
    if tree is None or not len(points):
        yield name, points
        return
    vantage, radius, left, right = tree
    distances = _distance(points, vantage).astype(int)
    yield from shards_of(left, points[distances <= radius], reach, 2 * name)
    yield from shards_of(right, points[distances > radius - reach], reach, 2 * name + 1)


def linked_points(points: np.ndarray, reach: int):
    """Links (point, smaller-placed point of its group) that connect all points of a shard as
    their distances of ``reach`` or less do."""
    node = _node(points, reach) if len(points) > _LEAF else None
    if node:
        yield from linked_points(points[node[2]], reach)
        yield from linked_points(points[node[3]], reach)
        return
    near = []
    for start in range(0, len(points), 512):
        close = np.bitwise_count(points[start:start + 512, None] ^ points[None, :]) <= reach
        rows, columns = np.nonzero(close)
        near.append(np.stack([rows + start, columns]))
        if len(near) > 8:  # dense groups: keep what connects them, not every pair
            near = [_forest(np.hstack(near), len(points))]
    if near:
        a, b = _forest(np.hstack(near), len(points))
        yield points[a], points[b]


def _forest(pairs: np.ndarray, n: int) -> np.ndarray:
    """Each point that has links with the first point of its group, as two rows."""
    a, b = pairs[:, pairs[0] != pairs[1]]
    group = np.arange(n)
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        np.minimum.at(least, b, group[a])
        least = np.minimum(least, least[least])
        if (least == group).all():
            moved = np.flatnonzero(group != np.arange(n))
            return np.stack([moved, group[moved]])
        group = least


def connected(links: DataFrame) -> DataFrame:
    """Every linked node with the least node of its component: ``node, root``.

    ``links`` has columns ``a`` and ``b``. Alternates large and small stars, one stored table a
    round, until the links stop changing.
    """
    def least(edges: DataFrame) -> DataFrame:
        found = edges.groupBy("a").agg(F.min("b").alias("m"))
        return edges.join(found.withColumn("m", F.least("a", "m")), "a")

    def told(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before, now = None, told(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("b", "a"))
        large = (least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        seen = least(large)
        edges = stored(seen.select("a", F.col("m").alias("b"))
                       .union(seen.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                       .distinct(), "links")
        before, now = now, told(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def named_groups(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``node, root, component_id`` of every node, from ``node, least_id`` and what ``connected`` found.

    ``component_id`` is the least id of the group. The result is stored, so Spark knows its size and
    can split the other side of a join with it, where one node may stand for very many rows.
    """
    members = roots.union(roots.select("root", "root").distinct()).join(nodes, "node")
    named = members.join(members.groupBy("root").agg(F.min("least_id").alias("group_id")), "root")
    return stored(nodes.join(named.select("node", "root", "group_id"), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), F.coalesce("group_id", "least_id").alias("component_id")),
        "groups")


def fingerprint_links(points: DataFrame, reach: int) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints (column ``point``) into their groups."""
    n = points.count()
    shards = min(MAX_SHARDS, n // SHARD_ROWS + 1)
    share = min(1.0, SHARD_SAMPLE * shards / max(n, 1))
    picked = F.pmod(F.xxhash64("point"), F.lit(1 << 30)) / float(1 << 30) < share
    tree = None
    if shards > 1:
        sample = np.sort(points.where(picked).toPandas()["point"].to_numpy(np.int64)).view(np.uint64)
        tree = build_tree(np.random.default_rng(7).permutation(sample), reach, SHARD_SAMPLE)

    def sent(batches):
        for batch in batches:
            for name, part in shards_of(tree, batch["point"].to_numpy(np.int64).view(np.uint64), reach):
                yield pd.DataFrame({"shard": name, "point": part.view(np.int64)})

    def searched(shard: pd.DataFrame) -> pd.DataFrame:
        found = list(linked_points(shard["point"].to_numpy(np.int64).view(np.uint64), reach))
        a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.uint64) for i in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (points.mapInPandas(sent, "shard long, point long")
            .groupBy("shard").applyInPandas(searched, "a long, b long"))


def _grouped(docs: DataFrame, reach: int, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Every row's id, ``text_hash``, ``point``, ``component_id``, and ``root``: the one
    fingerprint that stands for its group, also where ids are missing or repeated."""
    rows = stored(docs.select(id_col, F.xxhash64(text_col).alias("text_hash"),
                              fingerprints(text_col, shingle).alias("point")), "fingerprints")
    points = stored(rows.groupBy("point").agg(F.min(id_col).alias("least_id")), "distinct-fingerprints")
    links = connected(fingerprint_links(points.select("point"), reach))
    known = named_groups(points.withColumnRenamed("point", "node"), links).withColumnRenamed("node", "point")
    return rows.join(known, "point")


def near_duplicate_groups(docs: DataFrame, reach: int = 3, shingle: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col, text_hash, fingerprint, component_id`` of every row.

    Rows are linked when their fingerprints differ in ``reach`` bits or fewer; ``component_id``
    is the least id reachable over links, the row's own included. Rows without an id are linked
    like others but never name a group; a group of only such rows has a NULL id. ``text_hash``
    tells apart repeated ids with other texts. An empty table gives an empty result.
    """
    return _grouped(docs, reach, shingle, id_col, text_col).select(
        id_col, "text_hash", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, reach: int = 3, shingle: int = 3) -> DataFrame:
    """Documents without near-copies: exactly one of each group stays.

    It is the one with the least ``doc_id``, and of several with that id the one whose text has
    the least hash. Documents without an id come last.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash"))
    staying = (_grouped(docs, reach, shingle, "doc_id", "text").groupBy("root").agg(first.alias("first"))
               .select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")))
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    return (marked.join(staying, marked["doc_id"].eqNullSafe(staying["_id"])
                        & (marked["_text_hash"] == staying["_hash"]), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))
