"""Documents whose sets of word shingles overlap by a given share, and the groups that they form.

Two sets that overlap enough differ in few shingles. All possible shingles are dealt to segments by
hash, more of them than such sets can have differences; then at least one segment is the same in
both. Every document is indexed by the hash of its subset in each segment. A few segments are also
indexed with any one shingle left out, so that a single difference there is forgiven. A document
can therefore do without some segments: it skips those whose index entries are most common, by
their counts over the whole corpus. How many segments there are depends on a set's size band.

Documents that meet in the index are compared exactly. First each is held against two of the
documents that it met, which joins groups of many copies without listing their pairs. Only
documents that met and are not in one group by then are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coursemetrics.llm.few import join_few
from coursemetrics.llm.near_duplicates import connected, named_groups
from coursemetrics.llm.stored import stored

_MIX, _STEP = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
#: Growth of set sizes within a band.
_GROWTH = 1.38
#: Index entries of one key that a task compares at a time, and entries that it holds in all.
_PART_ROWS, _TASK_ROWS = 20_000, 200_000


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str, width: int) -> np.ndarray:
    """Hashes of the different runs of ``width`` words; fewer words are one run. ASCII letters are
    lower-cased. ``bytes.split`` cuts at just the characters that part words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    h = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        h = _mixed(h * _STEP + own[k:k + len(h)])
    return np.unique(h)


def shingle_set(text: str, width: int) -> set:
    """The shingles themselves."""
    words = text.encode("utf-8").lower().split()
    return set(zip(*(words[k:] for k in range(min(width, len(words)))))) if words else set()


@dataclass(frozen=True)
class Scheme:
    """How sets are cut into segments so that those with ``percent`` of their union in common meet."""

    percent: int

    def differences(self, size, other):
        """The most shingles by which two linked sets of these sizes can differ."""
        return (100 - self.percent) * (size + other) // (100 + self.percent)

    def _needed(self, size):
        """Units that a set must look up to meet every linked set that is not smaller."""
        return self.differences(size, 100 * size // self.percent) + 1

    @cached_property
    def starts(self) -> np.ndarray:
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(max(starts[-1] + 1, int(starts[-1] * _GROWTH)))
        return np.array(starts)

    def _segments(self, band: int) -> tuple[int, int]:
        """Segments of a band, and how many of them are indexed with a shingle left out, too."""
        n = int(self._needed(self.starts[band + 1] - 1))
        return n, 1 + n // 32

    def spare(self, size: int) -> int:
        """How many units a set can skip; a segment that forgives a difference has two."""
        n, doubled = self._segments(int(np.searchsorted(self.starts, size, "right")) - 1)
        return n + doubled - int(self._needed(size))

    def entries(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index keys of a set, and for each its segment times 8, plus 4 where the segment forgives
        a difference, 2 where a shingle is left out, and 1 in the set's own band.

        A set is entered in its own band, and in those of the smallest sets that it can be linked with.
        """
        band = int(np.searchsorted(self.starts, len(found), "right")) - 1
        lowest = int(np.searchsorted(self.starts, -(-self.percent * len(found) // 100), "right")) - 1
        keys, units = [], []
        for b in range(lowest, band + 1):
            n, doubled = self._segments(b)
            segment = ((found >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
            salt = np.arange(n, dtype=np.uint64) + np.uint64((b + 1) << 40)
            sums = np.zeros(n, np.uint64)
            np.add.at(sums, segment, found)
            lacks = segment < doubled
            keys += [_mixed(_mixed(sums) + salt), _mixed(_mixed((sums[segment] - found)[lacks]) + salt[segment[lacks]])]
            twice = 4 * (np.arange(n) < doubled) + (b == band)
            units += [8 * np.arange(n) + twice, 8 * segment[lacks] + 2 + twice[segment[lacks]]]
        return np.concatenate(keys).view(np.int64), np.concatenate(units)

    def may_link(self, size: int, parity: bytes, other_size: int, other_parity: bytes) -> bool:
        """False only if two sets cannot be linked, going by their sizes and parities."""
        if 100 * min(size, other_size) < self.percent * max(size, other_size):
            return False
        if len(parity) > len(other_parity):
            parity, other_parity = other_parity, parity
        a, b, width = int.from_bytes(parity, "little"), int.from_bytes(other_parity, "little"), 8 * len(other_parity)
        while width > 8 * len(parity):
            width //= 2
            b = (b >> width) ^ (b & ((1 << width) - 1))
        return (a ^ b).bit_count() <= self.differences(size, other_size)


def parities(found: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each of about as many bits. Every difference of
    two sets changes one bit at most."""
    width = max(64, 1 << max(len(found) - 1, 0).bit_length())
    odd = np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _entries(texts: DataFrame, scheme: Scheme, width: int) -> DataFrame:
    """``key, node, unit`` of every different text of a partition."""
    def entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for node, text in zip(batch["node"].to_pylist(), batch["text"].to_pylist()):
                if node not in seen and len(found := shingles(text, width)):
                    keys, units = scheme.entries(found)
                    rows.append((keys, np.full(len(keys), node), units))
                seen.add(node)
            if rows:
                key, node, unit = map(np.concatenate, zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(node), pa.array(unit)], ["key", "node", "unit"])

    return texts.mapInArrow(entered, "key long, node long, unit long")


def _levels(met: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, segment, level``: the segments that each set looks up in its own band, at level 2 if a
    difference is forgiven there. Units that no other set shares cost nothing; of the others, a set
    skips the most common ones as far as it can."""
    costs = met.where("unit & 1 = 1").groupBy("node", F.expr("unit >> 3").alias("segment")).agg(
        F.max(F.when(F.expr("unit & 2 = 0"), F.col("n"))).alias("same"), F.sum("n").alias("near"),
        F.max(F.expr("unit & 4 > 0")).alias("doubled"))
    units = costs.select("node", "segment", F.explode(F.array(
        F.struct(F.lit(1).alias("level"), F.col("same").alias("cost")),
        F.struct(F.lit(2).alias("level"), F.when(F.col("doubled"), F.col("near")).alias("cost")))).alias("u")
        ).select("node", "segment", "u.*").where("cost is not null")
    dearest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cost"), F.desc("level"), "segment"))
    return (units.withColumn("place", dearest).join(sets.select("node", "spare"), "node").where("place > spare")
            .groupBy("node", "segment").agg(F.max("level").alias("level")))


def _linked(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole sets overlap enough."""
    pairs = stored(pairs, "candidate-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared-texts")
    found = stored(join_few(texts, wanted, ["node"]).groupBy("node").agg(F.first("text").alias("text")), "compared-texts")

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, a = [], None, None
        for one, other in zip(left.to_pylist(), right.to_pylist()):
            if one != last:
                last, a = one, shingle_set(one, width)
            b = shingle_set(other, width)
            common = len(a & b)
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    both = (pairs.join(found.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b"))
    return stored(both.where(alike("a_text", "b_text")).select("a", "b"), "jaccard-links")


def _met_firsts(met: DataFrame, levels: DataFrame, sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Each set with the least and the greatest of those that it met by each of its keys."""
    @F.arrow_udf("boolean")
    def possible(*columns: pa.Array) -> pa.Array:
        return pa.array([scheme.may_link(*row) for row in zip(*(c.to_pylist() for c in columns))], pa.bool_())

    asked = met.withColumn("segment", F.expr("unit >> 3")).where("unit & 1 = 1").join(levels, ["node", "segment"])
    pairs = (asked.select(F.col("node").alias("a"), F.explode(F.array("least", "most")).alias("b")).where("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n_shingles").alias(f"{side}_size"),
                                       F.col("parity").alias(f"{side}_parity")), side)
    return pairs.where(possible("a_size", "a_parity", "b_size", "b_parity")).select("a", "b")


def _crossed(starts: np.ndarray, ends: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row number with every number of its range, about ``most`` pairs at a time."""
    sizes = ends - starts
    upto, row = sizes.cumsum(), 0
    while row < len(sizes):
        stop = max(row + 1, int(np.searchsorted(upto, upto[row] - sizes[row] + most)))
        n = sizes[row:stop]
        yield np.repeat(np.arange(row, stop), n), np.arange(n.sum()) + np.repeat(starts[row:stop] - n.cumsum() + n, n)
        row = stop


def _met_others(met: DataFrame, levels: DataFrame, sets: DataFrame, roots: DataFrame, scheme: Scheme) -> DataFrame:
    """Pairs of sets that met, are not in one group yet, and may be linked."""
    rows = stored(met.withColumn("segment", F.expr("unit >> 3"))
                  .join(levels.withColumn("own", F.lit(1)), ["node", "segment"], "left")
                  .join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"),
                          F.expr("(unit & 2) >> 1").alias("lacks"),
                          F.expr("if(unit & 1 = 1, coalesce(level, 0), 0)").alias("level")), "index-entries")
    open_keys = stored(rows.groupBy("key").agg(F.count("*").alias("n"), F.max("level").alias("asks"), F.min("root").alias("r"),
                                               F.max("root").alias("s")).where("asks > 0 and r < s")
                       .select("key", F.ceil(F.col("n") / _PART_ROWS).cast("int").alias("parts"), "n"), "open-keys")
    tasks = int((open_keys.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0) // _TASK_ROWS + 1)
    # Large keys are compared in parts: each entry is held in one of them, and asks in all.
    left = (rows.join(open_keys.drop("n"), "key").withColumn("home", F.pmod(F.xxhash64("node"), "parts").cast("int"))
            .join(sets.select("node", F.col("n_shingles").alias("size"), "parity"), "node")
            .withColumn("part", F.explode(F.when(F.col("level") > 0, F.sequence(F.lit(0), F.col("parts") - 1))
                                          .otherwise(F.array("home"))))
            .withColumn("held", F.col("part") == F.col("home")).drop("parts", "home"))

    def compared(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values(["key", "part", "root"], ignore_index=True)
        columns = {c: task[c].to_numpy() for c in ("node", "size", "lacks", "level")}
        parity, asks, holds = task["parity"].to_numpy(), np.flatnonzero(task["level"] > 0), np.flatnonzero(task["held"])

        def bounds(*names: str) -> list[np.ndarray]:
            """Per asking row, where the held rows that equal it in these columns begin and end."""
            place = task.groupby(list(names), sort=False).ngroup().to_numpy()
            return [np.searchsorted(place[holds], place[asks], side) for side in ("left", "right")]

        (first, last), (own_first, own_last) = bounds("key", "part"), bounds("key", "part", "root")
        found = set()
        for x, y in chain(_crossed(first, own_first), _crossed(own_last, last)):
            x, y = asks[x], holds[y]
            a, b = ({c: v[at] for c, v in columns.items()} for at in (x, y))
            fits = ((a["size"] < b["size"]) | ((a["size"] == b["size"]) & (a["node"] < b["node"]))
                    ) & (a["lacks"] + b["lacks"] < a["level"]) & (100 * a["size"] >= scheme.percent * b["size"])
            for i, j in zip(x[fits].tolist(), y[fits].tolist()):
                if scheme.may_link(int(columns["size"][i]), parity[i], int(columns["size"][j]), parity[j]):
                    found.add((columns["node"][i], columns["node"][j]))
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    return (left.groupBy(F.pmod(F.xxhash64("key", "part"), F.lit(tasks)))
            .applyInPandas(compared, "a long, b long").distinct())


def jaccard_groups(docs: DataFrame, percent: int = 85, width: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` of every row.

    Two rows are linked when their sets of ``width``-word shingles have at least ``percent`` in a
    hundred of their union in common; ``component_id`` is the least id reachable over links, the row's
    own included. Texts of fewer words are one shingle. NULL, empty and wordless texts have none and
    are linked with nothing. Rows without an id are linked like others but never name a group. Repeated
    rows are linked; an empty table gives an empty result; other columns are ignored. Equal texts are
    told by a 64-bit hash.
    """
    scheme = Scheme(percent)

    @F.arrow_udf("n_shingles long, spare int, parity binary")
    def described(texts: pa.Array) -> pa.Array:
        found = [shingles(t or "", width) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([len(f) for f in found], pa.int64()),
             pa.array([scheme.spare(len(f)) if len(f) else 0 for f in found], pa.int32()),
             pa.array([parities(f) for f in found], pa.binary())], ["n_shingles", "spare", "parity"])

    rows = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("node"), described(text_col).alias("d"))
                  .select("id", "node", "d.*"), "shingle-sets")
    sets = stored(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("least_id"), *[F.first(c).alias(c) for c in ("n_shingles", "spare", "parity")]), "distinct-sets")
    texts = docs.select(F.xxhash64(text_col).alias("node"), F.col(text_col).alias("text")).where("text is not null")
    entries = _entries(texts, scheme, width)
    shared = stored(entries.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("n"))
                    .where("least < most"), "shared-keys")
    met = stored(stored(entries.join(shared, "key"), "met-entries").distinct(), "distinct-entries")
    levels = stored(_levels(met, sets), "levels")
    links = _linked(_met_firsts(met, levels, sets, scheme), texts, percent, width)
    roots = stored(connected(links), "first-groups")
    more = _linked(_met_others(met, levels, sets, roots, scheme), texts, percent, width)
    groups = named_groups(sets.select("node", "least_id"), connected(roots.toDF("a", "b").union(more)))
    return (rows.join(groups, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
