"""Drawing the documents that are most like a target text.

Texts become hashed counts of word n-grams. A bucket's gain is the log of how much more often the
target holds it than the corpus; a document's weight is the mean gain of its n-grams. Documents
are drawn without replacement in proportion to the exponent of their weight, by adding Gumbel
noise to it and taking the highest sums.

N-grams are read straight off the text: separators collapse to single spaces, and an overlapping
search whose matches must begin and end at a space gives the bytes of one n-gram after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coursemetrics.llm.stored import stored

#: All ASCII characters but digits and lower-case letters, once the text is lower-cased.
_SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Scores and weights are whole thousandths.
_SCALE = 1000


def ngram_patterns(longest: int) -> list[regex.Pattern]:
    """For each length the pattern of an n-gram in a text with single spaces around every word."""
    return [regex.compile(rb"(?<= )[^ ]++" + rb" [^ ]++" * more) for more in range(longest)]


def ngram_buckets(text: str, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Words of a text, and the bucket of every n-gram: its checksum's remainder."""
    words = _SEPARATORS.sub(b" ", text.encode("utf-8").lower()).strip(b" ")
    spaced = b" %b " % words
    sums = [crc32(found[0]) for pattern in patterns for found in pattern.finditer(spaced, overlapped=True)]
    return words.count(b" ") + 1 if words else 0, (np.array(sums, np.uint32) % buckets).astype(np.uint16)


def _featured(texts: DataFrame, longest: int, buckets: int, label: str) -> DataFrame:
    """Stored rows with ``n_words`` and ``features``, the buckets as 16-bit numbers, for ``text``."""
    patterns = ngram_patterns(longest)

    @F.arrow_udf("n_words long, features binary")
    def features(column: pa.Array) -> pa.Array:
        found = [ngram_buckets(t or "", patterns, buckets) for t in column.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([f.tobytes() for _, f in found], pa.binary())],
            ["n_words", "features"])

    others = [c for c in texts.columns if c != "text"]
    return stored(texts.select(*others, features("text").alias("f")).select(*others, "f.*"), label)


def _bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How often all texts hold each bucket: one partial count a task, one row a bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features.as_buffer(), np.uint16), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = (featured.select("features").mapInArrow(counted, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, with one added to every count."""
    share = (target + 1.0) * (corpus.sum() + float(len(corpus)))
    return np.floor(_SCALE * np.log(share / ((corpus + 1.0) * (target.sum() + float(len(target)))))).astype(np.int64)


def _noise(id_col: str, seed: int) -> Column:
    """Thousandths of Gumbel noise that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-_SCALE * F.log(-F.log(part)))


def ranked(rows: DataFrame, order: list[Column], label: str) -> DataFrame:
    """The rows with their place in the whole order, ``rank`` from 1.

    Ranges of the order are numbered each on its own and shifted by the sizes of those before.
    """
    kept = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), label)
    before, shifts = 0, []
    for r in kept.groupBy("_range").count().orderBy("_range").collect():
        shifts.append((r["_range"], before))
        before += r["count"]
    shift = F.create_map(*[F.lit(x) for pair in shifts for x in pair]) if shifts else F.create_map(F.lit(0), F.lit(0))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return kept.withColumn("rank", (place + shift[F.col("_range")]).cast("long")).drop("_range")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_features, weight, score, rank`` of every document, all long.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn: those
    with the highest scores, ties going to smaller ids. ``rank`` is their place, NULL for all
    others. N-grams have up to ``longest`` words; ``weight`` and ``score`` are in thousandths.
    ``buckets`` is at most 65,536.

    NULL and wordless texts have no features and weight 0. Rows without an id share one noise and
    come last among ties; repeated rows are drawn each for itself. Without a target text all
    documents gain by rare n-grams alone; an empty table gives an empty result.
    """
    corpus = _featured(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), longest, buckets, "features")
    wanted = _featured(target.select(F.col(text_col).alias("text")), longest, buckets, "target-features")
    gains = bucket_gains(_bucket_counts(corpus, buckets), _bucket_counts(wanted, buckets))

    @F.arrow_udf("long")
    def weight(column: pa.Array) -> pa.Array:
        out = []
        for features in column:
            own = np.frombuffer(features.as_buffer(), np.uint16)
            out.append(int(gains[own].sum()) // max(len(own), 1))
        return pa.array(out, pa.int64())

    weighed = corpus.select(
        "id", "n_words", F.floor(F.octet_length("features") / 2).alias("n_features"), weight("features").alias("weight"))
    order = [F.desc("score"), F.asc_nulls_last("id")]
    scored = ranked(weighed.withColumn("score", F.col("weight") + _noise("id", seed))
                    .withColumn("eligible", F.col("n_words") >= least_words), [F.desc("eligible"), *order], "scores")
    drawn = scored.where("eligible").count() * percent // 100
    return scored.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
