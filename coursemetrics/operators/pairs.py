"""Course-by-course pair statistics computed as a blocked sparse matrix product.

Many questions about pairs of courses are entries of a Gram matrix G = X^T X, where X
has one row per "row key" (a viewer, a word, a signature slot) and one column per course:
shared viewers, dot products of word vectors, agreeing signature slots. ``block_gram``
computes the upper triangle of G without ever emitting one Spark row per pair of courses
within a row key:

* courses are numbered densely (``dense_ids``, without gathering them in one task) and
  cut into blocks of ``block`` courses;
* row keys are hashed into shards sized from the number of entries;
* every entry is sent to the block pairs its course block takes part in, and each
  (shard, block pair) task accumulates its block of G in a dense ``block x block`` array
  with NumPy, working through its rows in chunks of bounded size;
* the partial blocks, at most ``block * block`` values per task, are summed by a shuffle.

Work per task is bounded by the entries of one shard and one block pair, however many
courses a single viewer or word touches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursemetrics.operators.ids import dense_ids
from coursemetrics.session import checkpoint_root

DEFAULT_BLOCK = 256
ENTRIES_PER_SHARD = 1_000_000
PAIRS_PER_CHUNK = 2_000_000


def _block_product(block: int, pairs_per_chunk: int):
    """Per-group function for ``applyInPandas``: one block of X_i^T X_j for one row shard."""
    def product(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iat[0]), int(pdf["bj"].iat[0])
        left = pdf.loc[pdf["item_block"] == bi, ["row", "local", "w"]]
        right = pdf.loc[pdf["item_block"] == bj, ["row", "local", "w"]]
        gram = np.zeros(block * block, dtype=np.float64)
        if len(left) and len(right):
            degree = left.groupby("row").size().to_frame("dl").join(
                right.groupby("row").size().to_frame("dr"), how="inner")
            cost = (degree["dl"] * degree["dr"]).cumsum()
            chunk_of = (cost // pairs_per_chunk).rename("chunk")
            left = left.join(chunk_of, on="row", how="inner")
            right = right.join(chunk_of, on="row", how="inner")
            for chunk, lpart in left.groupby("chunk"):
                rpart = right[right["chunk"] == chunk]
                met = lpart.merge(rpart, on="row", suffixes=("_a", "_b"))
                if bi == bj:
                    met = met[met["local_a"] < met["local_b"]]
                index = met["local_a"].to_numpy() * block + met["local_b"].to_numpy()
                gram += np.bincount(index, weights=(met["w_a"] * met["w_b"]).to_numpy(),
                                    minlength=block * block)
        nz = np.flatnonzero(gram)
        return pd.DataFrame({"a": bi * block + nz // block, "b": bj * block + nz % block,
                             "dot": gram[nz]})
    return product


def block_gram(entries: DataFrame, row_col: str, item_col: str, weight_col: str | None = None,
               block: int = DEFAULT_BLOCK) -> DataFrame:
    """(item_a, item_b, dot) for item_a < item_b with a non-zero dot product.

    ``entries`` holds one row per non-zero (row key, item) with an optional weight (1 when
    absent); repeated (row key, item) rows must be combined by the caller.
    """
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    checkpoint_root(entries.sparkSession)
    base = entries.select(F.col(row_col).alias("row_key"), F.col(item_col).alias("item"),
                          weight.alias("w")).checkpoint()
    index = dense_ids(base, "item", "idx")
    n_items = index.count()
    n_entries = base.count()
    if n_items < 2 or n_entries == 0:
        return entries.sparkSession.createDataFrame(
            [], T.StructType([T.StructField("item_a", entries.schema[item_col].dataType),
                              T.StructField("item_b", entries.schema[item_col].dataType),
                              T.StructField("dot", T.DoubleType())]))
    shards = max(1, math.ceil(n_entries / ENTRIES_PER_SHARD))
    numbered = base.join(index, "item").select(
        F.pmod(F.xxhash64("row_key"), F.lit(shards)).alias("shard"),
        F.col("row_key").alias("row"),
        (F.col("idx") / block).cast("long").alias("item_block"),
        (F.col("idx") % block).cast("long").alias("local"), "w")
    # An entry goes only to the blocks in which its own row has entries.
    touched = numbered.select("row", F.col("item_block").alias("other")).distinct()
    spread = numbered.join(touched, "row").select(
        "shard", F.least("item_block", "other").alias("bi"),
        F.greatest("item_block", "other").alias("bj"), "row", "item_block", "local", "w")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
                           T.StructField("dot", T.DoubleType())])
    # Rows meet on their own key inside a task (never on a hash of it), so two row keys
    # can never be confused.
    partial = spread.groupBy("shard", "bi", "bj").applyInPandas(
        _block_product(block, PAIRS_PER_CHUNK), schema)
    summed = partial.groupBy("a", "b").agg(F.sum("dot").alias("dot"))
    ia = index.select(F.col("idx").alias("a"), F.col("item").alias("x"))
    ib = index.select(F.col("idx").alias("b"), F.col("item").alias("y"))
    named = summed.join(ia, "a").join(ib, "b")
    return named.select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"), "dot")


def course_viewer_entries(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id): users viewing a chapter listed under the course."""
    members = chapters.where(F.col("course_id").isNotNull()).select("chapter_id", "course_id").distinct()
    known = views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()) \
        .select("user_id", "chapter_id").distinct()
    return known.join(members, "chapter_id").select("user_id", "course_id").distinct()


def course_co_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_a, course_b, shared_viewers) for course pairs with at least one common viewer."""
    return shared_viewers(course_viewer_entries(views, chapters))


def shared_viewers(entries: DataFrame) -> DataFrame:
    """The same from distinct (user_id, course_id) rows."""
    gram = block_gram(entries, "user_id", "course_id")
    return gram.select(F.col("item_a").alias("course_a"), F.col("item_b").alias("course_b"),
                       F.round("dot").cast("long").alias("shared_viewers"))


def course_similarity_by_words(word_counts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(course_a, course_b, cosine) from (course_id, word, n) counts, cosine >= threshold.

    Vectors are scaled to unit length first, so the blocked product gives cosines directly.
    """
    norms = word_counts.groupBy("course_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    unit = word_counts.join(norms, "course_id") \
        .select("word", "course_id", (F.col("n") / F.col("norm")).alias("w"))
    gram = block_gram(unit, "word", "course_id", "w")
    return gram.where(F.col("dot") >= F.lit(threshold)).select(
        F.col("item_a").alias("course_a"), F.col("item_b").alias("course_b"),
        F.col("dot").alias("cosine"))


# --- MinHash signatures -----------------------------------------------------------------

def _minhash_partials(slots: int, seed: int):
    """Per-partition MinHash signature of every course seen in the partition.

    Slot h hashes a user with the SplitMix64 finaliser of (user hash + seed_h), a strong
    64-bit mixer, keeping 63 bits so signed and unsigned orders agree.
    """
    def partials(batches):
        seeds = np.random.default_rng(seed).integers(0, 2 ** 63 - 1, size=slots, dtype=np.int64) \
            .astype(np.uint64)
        best: dict[int, np.ndarray] = {}
        with np.errstate(over="ignore"):
            for pdf in batches:
                if pdf.empty:
                    continue
                z = pdf["user_hash"].to_numpy().astype(np.uint64)[:, None] + seeds[None, :]
                z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                z = (z ^ (z >> np.uint64(31))) >> np.uint64(1)
                frame = pd.DataFrame(z.astype(np.int64))
                frame["course"] = pdf["course_id"].to_numpy()
                for course, mins in frame.groupby("course").min().iterrows():
                    values = mins.to_numpy(dtype=np.int64)
                    current = best.get(course)
                    best[course] = values if current is None else np.minimum(current, values)
        if best:
            for course, values in best.items():
                yield pd.DataFrame({"course_id": course, "slot": np.arange(slots), "value": values})
    return partials


def minhash_signatures(entries: DataFrame, slots: int = 1024, seed: int = 17) -> DataFrame:
    """(course_id, slot, value): MinHash signature of each course's viewer set.

    Each task folds its (user, course) rows into per-course minima; the partial signatures
    (one per course and task) meet in a plain minimum per course and slot, so no task gathers
    a course's signatures.
    """
    partial = entries.select("course_id", F.xxhash64("user_id").alias("user_hash")) \
        .mapInPandas(_minhash_partials(slots, seed), "course_id long, slot int, value long")
    return partial.groupBy("course_id", "slot").agg(F.min("value").alias("value"))


def similar_courses_approx(views: DataFrame, chapters: DataFrame, threshold: float = 0.5,
                           slots: int = 1024) -> DataFrame:
    """(course_a, course_b, est_jaccard) for course pairs whose viewer sets look alike.

    est_jaccard is the share of signature slots on which two courses agree; agreeing slots
    are counted with ``block_gram`` over (slot, value) keys. With 1,024 slots the standard
    error is at most 0.016. Pairs estimated at or above ``threshold`` are returned.
    """
    sigs = minhash_signatures(course_viewer_entries(views, chapters), slots)
    slot_values = sigs.select(F.concat_ws(":", F.col("slot").cast("string"), F.col("value").cast("string"))
                .alias("slot_value"), "course_id")
    gram = block_gram(slot_values, "slot_value", "course_id")
    est = gram.select(F.col("item_a").alias("course_a"), F.col("item_b").alias("course_b"),
                      (F.col("dot") / F.lit(float(slots))).alias("est_jaccard"))
    return est.where(F.col("est_jaccard") >= F.lit(threshold))
