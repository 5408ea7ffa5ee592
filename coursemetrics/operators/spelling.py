"""Likely misspellings: rare words within two edits of a much more frequent one.

Two words within two edits are equal once at most two letters are deleted from each. So every word is
keyed by all that remains of it after up to two deletions, and only words that share a key are compared.
Long words have too many such keys. They are cut in three instead: two edits leave one third as it was,
moved by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.text import clean_line

EDITS = 2
#: Words from this length on are keyed by their thirds. Those up to two letters longer are also keyed
#: by deletions, so that words on both sides of the border meet.
LONG = 18


def spoken_words(lines: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs, white space of any kind parting words."""
    return lines.select(F.explode(F.split(clean_line(F.col("line")), r"\s+")).alias("word")) \
        .where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _less_one(word: Column) -> Column:
    """The word without each of its letters in turn."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _deletions(word: Column) -> Column:
    once = F.array_distinct(_less_one(word))
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _less_one))))


def _third(word: Column, length: Column, part: int, shift: int) -> Column:
    """One third of a word of a given length, named by both, as it stands ``shift`` places on."""
    size = F.floor(length / 3).cast("int")
    taken = size if part < 2 else length - 2 * size
    begin = size * part + 1 + shift
    return F.when(begin > 0, F.concat_ws(":", length, F.lit(part), F.substring(word, begin, taken)))


def _keyed(words: DataFrame, frequent: bool) -> DataFrame:
    """One row per word and key; frequent words are looked up as all lengths that rare ones may have."""
    word, length = F.col("word"), F.length("word")
    moves = range(-EDITS, EDITS + 1) if frequent else (0,)
    thirds = F.array_distinct(F.array_compact(F.array(*[
        _third(word, length + more, part, shift) for more in moves for part in range(3) for shift in moves])))
    short = words.where(length < LONG + EDITS).withColumn("key", F.explode(_deletions(word)))
    return short.union(words.where(length >= LONG).withColumn("key", F.explode(thirds)))


def misspelled_terms(lines: DataFrame, times: int = 20, least_letters: int = 5) -> DataFrame:
    """(word, n, suggestion, suggestion_n, edits) for every word with a word within two edits that
    occurs at least ``times`` as often.

    Both have ``least_letters`` letters or more. The suggestion is the nearest such word, then the most
    frequent, then the first in the alphabet.
    """
    words = spoken_words(lines).where(F.length("word") >= least_letters)
    rare = _keyed(words, False)
    right = _keyed(words.where(F.col("n") >= times), True) \
        .select("key", F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"))
    met = rare.join(right, "key").where(F.col("suggestion_n") >= times * F.col("n")).drop("key").distinct()
    near = met.withColumn("edits", F.levenshtein("word", "suggestion", EDITS)).where("edits > 0")
    best = near.groupBy("word", "n").agg(F.min(F.struct(
        "edits", (-F.col("suggestion_n")).alias("less"), "suggestion", "suggestion_n")).alias("best"))
    return best.select("word", "n", "best.suggestion", "best.suggestion_n", "best.edits")
