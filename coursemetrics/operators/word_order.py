"""How disordered the words of subtitles are, by a smoothed model of which word follows which."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.text import clean_line
from coursemetrics.session import stored


def _neighbours(lines: DataFrame) -> DataFrame:
    """(course_id, chapter_id, word, next, n): words that directly follow each other in a line."""
    words = F.filter(F.split(clean_line(F.col("line")), r"\s+"), lambda w: w != "")
    split = lines.distinct().select("course_id", "chapter_id", words.alias("words")).where(F.size("words") > 1)
    last = F.size("words") - 1
    pairs = F.arrays_zip(F.slice("words", 1, last).alias("word"), F.slice("words", 2, last).alias("next"))
    return split.select("course_id", "chapter_id", F.explode(pairs).alias("pair")) \
        .groupBy("course_id", "chapter_id", "pair.word", "pair.next").agg(F.count(F.lit(1)).alias("n"))


def garbled_subtitles(lines: DataFrame, smoothing: float = 10.0) -> DataFrame:
    """(course_id, chapter_id, pairs, disorder) per chapter with two words in a line.

    ``disorder`` compares, over all pairs of neighbours, the plain chance of the second word with its
    chance after the first one, as a geometric mean. Ordinary speech is well below text whose words were
    shuffled. The pair being judged is left out of the second chance, which leans towards the plain one
    as if ``smoothing`` more pairs had been seen. Repeated rows count once.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be above 0")
    spoken = stored(_neighbours(lines), "word-pairs")
    pairs = stored(spoken.groupBy("word", "next").agg(F.sum("n").alias("together")), "word-pair-counts")
    starts = pairs.groupBy("word").agg(F.sum("together").alias("starts"))
    ends = pairs.groupBy("next").agg(F.sum("together").alias("ends"))
    total = pairs.agg(F.sum("together")).scalar()
    plain = F.col("ends") / total
    after = (F.col("together") - 1 + smoothing * F.col("plain")) / (F.col("starts") - 1 + smoothing)
    judged = stored(pairs.join(starts, "word").join(ends, "next").withColumn("plain", plain)
                    .select("word", "next", F.ln(F.col("plain") / after).alias("surprise")), "word-pair-surprise")
    return spoken.join(judged, ["word", "next"]).groupBy("course_id", "chapter_id").agg(
        F.sum("n").alias("pairs"), F.exp(F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).alias("disorder"))
