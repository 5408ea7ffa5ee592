"""Subtitle files rebuilt from their lines: one row per cue.

A subtitle file is a run of cues, each a cue number line, a ``hh:mm:ss,mmm -->
hh:mm:ss,mmm`` time line, one or more lines of speech and a blank line. Lines carry their
position in the chapter's file; rows repeated with the same ``line_id`` are copies of one
physical line. Cues are numbered per file by counting the blank lines before each line in
a window over that file, so a file is the largest unit any task handles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemetrics.functions.parse import trim_space
from coursemetrics.functions.text import explode_tokens
from coursemetrics.operators.keywords import remove_stopwords

TIME_LINE_PATTERN = (r"^\s*(\d{2}):(\d{2}):(\d{2})[,.](\d{3})\s*-->\s*"
                     r"(\d{2}):(\d{2}):(\d{2})[,.](\d{3})")

# A line that holds two times and nothing else, once trimmed.
EXACT_TIME_LINE = r"^\d{2}:\d{2}:\d{2},\d{3} --> \d{2}:\d{2}:\d{2},\d{3}\z"


def _millis(text, first_group: int):
    parts = [F.regexp_extract(text, TIME_LINE_PATTERN, first_group + i).cast("long")
             for i in range(4)]
    return parts[0] * 3600000 + parts[1] * 60000 + parts[2] * 1000 + parts[3]


def subtitle_cues(lines: DataFrame) -> DataFrame:
    """(course_id, chapter_id, cue_index, cue_number, start_ms, end_ms, text) per cue.

    ``cue_index`` counts cues from 1 in file order; ``cue_number`` is the number written
    in the file (NULL when that line is not a number); times are NULL when the time line
    is malformed; ``text`` joins the speech lines with line feeds, trailing carriage
    returns removed.
    """
    physical = lines.dropDuplicates(["line_id"]).select(
        "course_id", "chapter_id", "line_no", "line_id",
        F.regexp_replace("line", r"\r+\z", "").alias("text"))
    in_file = Window.partitionBy("course_id", "chapter_id").orderBy("line_no", "line_id")
    blank = (trim_space(F.col("text")) == "").cast("int")
    marked = physical.withColumn("is_blank", blank) \
        .withColumn("cue_index", F.sum("is_blank").over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    body = marked.where(F.col("is_blank") == 0)
    in_cue = Window.partitionBy("course_id", "chapter_id", "cue_index").orderBy("line_no", "line_id")
    body = body.withColumn("pos", F.row_number().over(in_cue))
    cues = body.groupBy("course_id", "chapter_id", "cue_index").agg(
        F.max(F.when(F.col("pos") == 1, F.col("text"))).alias("number_text"),
        F.max(F.when(F.col("pos") == 2, F.col("text"))).alias("time_text"),
        F.array_sort(F.collect_list(F.when(F.col("pos") >= 3, F.struct("pos", "text"))))
        .alias("speech"))
    number = trim_space(F.col("number_text"))
    timed = F.col("time_text").rlike(TIME_LINE_PATTERN)
    order = Window.partitionBy("course_id", "chapter_id").orderBy("cue_index")
    return cues.select(
        "course_id", "chapter_id",
        F.row_number().over(order).cast("int").alias("cue_index"),
        F.when(number.rlike(r"^[0-9]{1,9}\z"), number.cast("int")).alias("cue_number"),
        F.when(timed, _millis(F.col("time_text"), 1)).alias("start_ms"),
        F.when(timed, _millis(F.col("time_text"), 5)).alias("end_ms"),
        F.array_join(F.transform("speech", lambda s: s["text"]), "\n").alias("text"))


def _exact_millis(line, first_group: int):
    """Start (group 1) or end (group 5) of an exact time line; NULL for other lines."""
    text = trim_space(line)
    return F.when(text.rlike(EXACT_TIME_LINE), _millis(text, first_group))


def chapter_lengths(lines: DataFrame) -> DataFrame:
    """(chapter_id, length_ms): the latest end of a subtitle, for chapters that have one."""
    return lines.groupBy("chapter_id").agg(F.max(_exact_millis(F.col("line"), 5)).alias("length_ms")) \
        .where(F.col("length_ms").isNotNull())


def search_index(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(word, course_id, chapter_id, n, first_ms): where each non-stop word is spoken.

    ``n`` counts the word in the chapter's file, repeated rows again; ``first_ms`` is the start
    of the earliest cue with it, NULL when no time line comes before the word.
    """
    above = Window.partitionBy("course_id", "chapter_id").orderBy("line_no", "line_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    timed = lines.withColumn("at_ms", F.last(_exact_millis(F.col("line"), 1), ignorenulls=True).over(above))
    tokens = remove_stopwords(explode_tokens(timed, "line", ("course_id", "chapter_id", "at_ms")), stop_words)
    return tokens.groupBy("word", "course_id", "chapter_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("at_ms").alias("first_ms"))


def _bucket(word, buckets: int):
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_search_index(index: DataFrame, path: str, buckets: int = 64) -> None:
    """Write the index in folders by a hash of the word, sorted by word within each file, so a
    look-up opens one folder and skips most of its row groups."""
    index.withColumn("bucket", _bucket(F.col("word"), buckets)) \
        .repartitionByRange("bucket", "word", "chapter_id").sortWithinPartitions("bucket", "word") \
        .write.partitionBy("bucket").parquet(path)


def look_up(spark: SparkSession, path: str, word: str, buckets: int = 64) -> DataFrame:
    """The index rows of one word (lower case), most frequent first; ``buckets`` as written."""
    number = spark.range(1).select(_bucket(F.lit(word), buckets)).first()[0]
    return spark.read.parquet(path).where((F.col("bucket") == number) & (F.col("word") == word)) \
        .drop("bucket").orderBy(F.col("n").desc(), "course_id", "chapter_id")


def search(lines: DataFrame, stop_words: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """(question, rank, course_id, chapter_id, score): the k chapters that match each question best.

    Scores are BM25 with the usual constants: a question's word counts more the fewer chapters have it,
    and less each time it is repeated, sooner so in long chapters. ``questions`` has a column ``question``;
    equal and NULL questions are dropped, and one without a match gives no row.
    """
    repeats, by_length = 1.2, 0.75
    index = search_index(lines, stop_words).select("word", "course_id", "chapter_id", "n")
    files = index.groupBy("course_id", "chapter_id").agg(F.sum("n").alias("length"))
    size = files.agg(F.struct(F.count(F.lit(1)).alias("files"), F.avg("length").alias("usual"))).scalar()
    asked = questions.select("question").dropna().distinct()
    asked = remove_stopwords(explode_tokens(asked, "question", ("question",)), stop_words).distinct()
    # Only words that were asked for are kept before chapters are counted and weighed.
    found = index.join(asked.select("word").distinct(), "word")
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("having")).select(
        "word", size["usual"].alias("usual"), F.ln(1 + (size["files"] - F.col("having") + 0.5) / (F.col("having") + 0.5)).alias("rarity"))
    length = 1 - by_length + by_length * F.col("length") / F.col("usual")
    weighed = found.join(rarity, "word").join(files, ["course_id", "chapter_id"]).select(
        "word", "course_id", "chapter_id",
        (F.col("rarity") * (repeats + 1) * F.col("n") / (F.col("n") + repeats * length)).alias("weight"))
    scores = asked.join(weighed, "word").groupBy("question", "course_id", "chapter_id").agg(F.sum("weight").alias("score"))
    # Sums can differ in their last digits by the order of their parts; rounded ones tie as they should.
    best = Window.partitionBy("question").orderBy(F.round("score", 9).desc(), "course_id", "chapter_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("question", "rank", "course_id", "chapter_id", "score")
