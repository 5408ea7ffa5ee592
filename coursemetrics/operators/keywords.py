"""Keywords of subtitle text: tokens, stop words, counts, rankings and per-course weights.

Tokens come from ``coursemetrics.functions.text``. A stop word matches a token exactly,
with no trimming or case folding, so an entry such as ``The`` never matches anything.
Removing stop words is a left-anti join against the distinct stop list, which Spark broadcasts
by its size; unlike ``subtract`` or ``exceptAll`` it keeps every occurrence of other words.

Counting words is a hash aggregate with map-side partial counts, so a very frequent word
is combined inside each task before the shuffle. Rankings use ``orderBy().limit()``
(a single top-k pass with no range shuffle) or ``row_number() <= k`` per group, which
Spark limits inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.functions.text import clean_line, explode_tokens, is_token, split_on_spaces
from coursemetrics.session import checkpoint_root


def subtitle_tokens(lines: DataFrame,
                    keep: tuple[str, ...] = ("line_id", "course_id", "chapter_id")) -> DataFrame:
    """One row per token occurrence with the line's ids; stop words are not removed."""
    return explode_tokens(lines, "line", keep)


def stop_list(stop_words: DataFrame) -> DataFrame:
    """The distinct stop list as one ``word`` column, entries kept verbatim."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()


def remove_stopwords(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokens that are not stop words (left-anti join; other tokens keep every occurrence)."""
    kept = tokens.join(stop_list(stop_words), "word", "left_anti")
    return kept.select(*tokens.columns)


def flag_stopwords(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(word, is_stopword) for each row of ``words``."""
    flagged = stop_list(stop_words).withColumn("is_stopword", F.lit(True))
    return words.join(flagged, "word", "left").select(
        "word", F.coalesce("is_stopword", F.lit(False)).alias("is_stopword"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """(word, n): occurrences of each token."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """(n, word) ordered by n descending, then word ascending in code-point order."""
    return counts.select("n", "word").orderBy(F.col("n").desc(), F.col("word").asc())


def top_k(counts: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of ``rank_by_frequency``, or all if fewer."""
    return rank_by_frequency(counts).limit(k)


def course_count(lines: DataFrame) -> int:
    """Number of distinct courses with subtitle lines (one scalar)."""
    return lines.select("course_id").distinct().count()


def derive_stopwords(lines: DataFrame) -> DataFrame:
    """Tokens that occur in the subtitles of every course: (word).

    Distinct (word, course) pairs are counted per word and compared with the number of
    courses; no stop list is read.
    """
    courses = course_count(lines)
    pairs = explode_tokens(lines, "line", ("course_id",)).distinct()
    per_word = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("courses"))
    return per_word.where(F.col("courses") == F.lit(courses)).select("word")


def top_keywords(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """(n, word): the k most frequent non-stop words, in rank order."""
    tokens = remove_stopwords(explode_tokens(lines), stop_words)
    return top_k(word_counts(tokens), k)


def top_keywords_auto_stop(lines: DataFrame, k: int = 10) -> DataFrame:
    """(n, word): top k of the words that some course does not use.

    The text is cut into tokens once; totals and courses come from the counts per course.
    """
    per_course = explode_tokens(lines, "line", ("course_id",)).groupBy("course_id", "word") \
        .agg(F.count(F.lit(1)).alias("n"))
    totals = per_course.groupBy("word").agg(F.sum("n").alias("n"), F.count("course_id").alias("courses"))
    return top_k(totals.where(F.col("courses") != course_count(lines)).select("word", "n"), k)


def top_keywords_by_course(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """(course_id, rank, word, n): each course's k most frequent non-stop words."""
    tokens = remove_stopwords(explode_tokens(lines, "line", ("course_id",)), stop_words)
    counts = tokens.groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("course_id").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "course_id", F.col("rank").cast("int").alias("rank"), "word", "n")


def word_course_frequency(lines: DataFrame) -> DataFrame:
    """(word, courses, chapters, n): spread and frequency of every token, stop words kept.

    Tokens are first counted per (word, course, chapter), which collapses the text to the
    vocabulary of each chapter before the distinct counts run.
    """
    tokens = explode_tokens(lines, "line", ("course_id", "chapter_id"))
    per_chapter = tokens.groupBy("word", "course_id", "chapter_id").agg(F.count(F.lit(1)).alias("n"))
    return per_chapter.groupBy("word").agg(
        F.count_distinct("course_id").alias("courses"),
        F.count_distinct("chapter_id").alias("chapters"),
        F.sum("n").alias("n"))


def course_vocabulary_size(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(course_id, chapter_id, lines, tokens, distinct_words) per chapter, and per course
    with chapter_id null. ``lines`` counts rows, repeats included."""
    line_counts = lines.groupBy("course_id", "chapter_id").agg(F.count(F.lit(1)).alias("lines"))
    tokens = remove_stopwords(explode_tokens(lines, "line", ("course_id", "chapter_id")), stop_words)
    per_word = tokens.groupBy("course_id", "chapter_id", "word").agg(F.count(F.lit(1)).alias("n"))
    chapter_words = per_word.groupBy("course_id", "chapter_id").agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words"))
    course_words = per_word.groupBy("course_id", "word").agg(F.sum("n").alias("n")) \
        .groupBy("course_id").agg(F.sum("n").alias("tokens"),
                                  F.count(F.lit(1)).alias("distinct_words"))
    chapter_rows = line_counts.join(chapter_words, ["course_id", "chapter_id"], "left")
    course_lines = line_counts.groupBy("course_id").agg(F.sum("lines").alias("lines"))
    course_rows = course_lines.join(course_words, "course_id", "left") \
        .withColumn("chapter_id", F.lit(None).cast("long"))
    cols = ["course_id", "chapter_id", F.col("lines").cast("long").alias("lines"),
            F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
            F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words")]
    return chapter_rows.select(*cols).unionByName(course_rows.select(*cols))


def course_word_counts(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(course_id, word, n): non-stop token counts per course."""
    tokens = remove_stopwords(explode_tokens(lines, "line", ("course_id",)), stop_words)
    return tokens.groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("n"))


def course_keyword_tfidf(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """(course_id, rank, word, tfidf): words most particular to each course.

    tf is a word's share of the course's non-stop tokens; idf is ln(C / df) with C the
    number of courses with subtitle lines and df the number of courses using the word.
    """
    courses = course_count(lines)
    counts = course_word_counts(lines, stop_words)
    weighted = counts.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("word"))) \
        .withColumn("course_tokens", F.sum("n").over(Window.partitionBy("course_id"))) \
        .withColumn("tfidf", (F.col("n") / F.col("course_tokens"))
                    * F.log(F.lit(float(courses)) / F.col("df")))
    order = Window.partitionBy("course_id").orderBy(F.col("tfidf").desc(), F.col("word").asc())
    ranked = weighted.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "course_id", F.col("rank").cast("int").alias("rank"), "word", "tfidf")


def subtitle_phrases(lines: DataFrame, stop_words: DataFrame, threshold: float = 10.83) -> DataFrame:
    """(first_word, second_word, n, score): neighbouring words that meet more often than chance.

    Pairs are two tokens in a row within a line, neither a stop word. ``score`` is the
    log-likelihood ratio of the pair's two-by-two table; the default threshold is the 0.1%
    level of its chi-squared distribution. The text is read once: pair counts are checkpointed
    and all totals come from them.
    """
    tokens = lines.select(F.filter(split_on_spaces(clean_line(F.col("line"))), is_token).alias("t"))
    pair = F.explode(F.arrays_zip(F.slice("t", F.lit(1), F.size("t") - 1).alias("first_word"),
                                  F.slice("t", F.lit(2), F.size("t") - 1).alias("second_word")))
    counts = tokens.where(F.size("t") > 1).select(pair.alias("p")).select("p.*") \
        .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    for side in ("first_word", "second_word"):
        counts = counts.join(stop_list(stop_words).withColumnRenamed("word", side), side, "left_anti")
    checkpoint_root(lines.sparkSession)
    counts = counts.select("first_word", "second_word", "n").checkpoint()
    total = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    told = counts.withColumn("a", F.sum("n").over(Window.partitionBy("first_word"))) \
        .withColumn("b", F.sum("n").over(Window.partitionBy("second_word")))
    n, a, b = (F.col(c).cast("double") for c in ("n", "a", "b"))

    def cell(count, row, column):
        return F.when(count > 0, count * F.log(count * total / (row * column))).otherwise(0.0)

    score = 2 * (cell(n, a, b) + cell(a - n, a, total - b) + cell(b - n, total - a, b)
                 + cell(total - a - b + n, total - a, total - b))
    return told.withColumn("score", score) \
        .where((n * total > a * b) & (F.col("score") >= threshold)) \
        .select("first_word", "second_word", "n", "score")


# A stop-list entry can match a cleaned token only when it holds just ASCII lower-case
# letters and the white space the cleaner keeps, with at least one letter.
MATCHABLE_PATTERN = r"^[a-z\t\n\u000B\f\r]*[a-z][a-z\t\n\u000B\f\r]*\z"


def stop_list_check(stop_words: DataFrame) -> DataFrame:
    """(word, copies, matchable) per distinct stop-list entry, compared exactly."""
    return stop_words.groupBy("word").agg(F.count(F.lit(1)).alias("copies")) \
        .withColumn("matchable", F.coalesce(F.col("word").rlike(MATCHABLE_PATTERN), F.lit(False)))
