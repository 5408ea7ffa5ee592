"""Keyword jobs over subtitle lines and the supplied stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.functions import text
from coursemetrics.operators import keywords as kw
from coursemetrics.operators import pairs, sketches, spelling, subtitles, word_order
from coursemetrics.session import scratch_dir
from coursemetrics.tables import COURSE_TITLES, STOP_WORDS, SUBTITLE_LINES, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SUBTITLE_LINES)


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STOP_WORDS)


def subtitle_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.subtitle_tokens(_lines(spark, tables_dir))


def strip_non_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, line) with non-letters deleted."""
    return _lines(spark, tables_dir).select(
        "line_id", text.strip_non_letters(F.col("line")).alias("line"))


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, line) cleaned and lower-cased."""
    return _lines(spark, tables_dir).select("line_id", text.clean_line(F.col("line")).alias("line"))


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, word): every piece of every cleaned line, blank pieces included."""
    return text.explode_pieces(_lines(spark, tables_dir), "line", ("line_id",))


def filter_nonblank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, word): the pieces that are tokens."""
    return text.explode_tokens(_lines(spark, tables_dir), "line", ("line_id",))


def anti_join_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, word): tokens outside the stop list, every occurrence kept."""
    return kw.remove_stopwords(filter_nonblank(spark, tables_dir), _stop(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = kw.remove_stopwords(text.explode_tokens(_lines(spark, tables_dir)),
                                 _stop(spark, tables_dir))
    return kw.word_counts(tokens)


def sort_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, word) for every non-stop word, in rank order."""
    return kw.rank_by_frequency(word_counts(spark, tables_dir))


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return kw.top_keywords(_lines(spark, tables_dir), _stop(spark, tables_dir), k)


def flag_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = text.explode_tokens(_lines(spark, tables_dir)).select("word").distinct()
    return kw.flag_stopwords(words, _stop(spark, tables_dir))


def scan_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list as a distinct set of verbatim entries."""
    return kw.stop_list(_stop(spark, tables_dir))


def derive_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.derive_stopwords(_lines(spark, tables_dir))


def top_keywords_auto_stop(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return kw.top_keywords_auto_stop(_lines(spark, tables_dir), k)


def top_keywords_by_course(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return kw.top_keywords_by_course(_lines(spark, tables_dir), _stop(spark, tables_dir), k)


def word_course_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.word_course_frequency(_lines(spark, tables_dir))


def course_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.course_vocabulary_size(_lines(spark, tables_dir), _stop(spark, tables_dir))


def course_keyword_tfidf(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return kw.course_keyword_tfidf(_lines(spark, tables_dir), _stop(spark, tables_dir), k)


def stop_list_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.stop_list_check(_stop(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str, k: int = 10,
                        eps: float = 0.00025) -> DataFrame:
    """(word, est_n): frequent non-stop words from one pass over the tokens."""
    tokens = kw.remove_stopwords(text.explode_tokens(_lines(spark, tables_dir)),
                                 _stop(spark, tables_dir))
    return sketches.top_frequent(tokens, "word", k, eps, "word", "est_n")


def subtitle_phrases(spark: SparkSession, tables_dir: str, threshold: float = 10.83) -> DataFrame:
    """Two-word terms of the subtitles, with their counts and likelihood ratios."""
    return kw.subtitle_phrases(_lines(spark, tables_dir), _stop(spark, tables_dir), threshold)


def misspelled_terms(spark: SparkSession, tables_dir: str, times: int = 20) -> DataFrame:
    """Rare subtitle words close to a much more frequent one, with that word."""
    return spelling.misspelled_terms(_lines(spark, tables_dir), times)


def garbled_subtitles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How disordered each chapter's words are; garbled files score highest."""
    return word_order.garbled_subtitles(_lines(spark, tables_dir))


def chapter_search(spark: SparkSession, tables_dir: str, questions: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k chapters that match each question best; every course title is asked by default."""
    if questions is None:
        questions = read_table(spark, tables_dir, COURSE_TITLES).select(F.col("title").alias("question"))
    return subtitles.search(_lines(spark, tables_dir), _stop(spark, tables_dir), questions, k)


def subtitle_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the search index of the subtitles under the shared checkpoint folder, in the
    layout that ``subtitles.look_up`` reads, and read it back."""
    folder = scratch_dir(spark, "subtitle-index")
    subtitles.write_search_index(
        subtitles.search_index(_lines(spark, tables_dir), _stop(spark, tables_dir)), folder)
    return spark.read.parquet(folder).drop("bucket")


def subtitle_cues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subtitles.subtitle_cues(_lines(spark, tables_dir))


def course_similarity_by_words(spark: SparkSession, tables_dir: str,
                               threshold: float = 0.5) -> DataFrame:
    counts = kw.course_word_counts(_lines(spark, tables_dir), _stop(spark, tables_dir))
    return pairs.course_similarity_by_words(counts, threshold)


# --- The same results in SQL over views named after the tables -------------------------

TOKENS_CTE = r"""
pieces AS (
  SELECT line_id, course_id, chapter_id,
         unnest(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word
  FROM subtitle_lines
), tokens AS (
  SELECT * FROM pieces WHERE regexp_matches(word, '[^\x00-\x20]')
), stop AS (
  SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
), kept AS (
  SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stop)
)"""

WORD_COUNTS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS n FROM kept GROUP BY word
"""

SORT_DESCENDING_SQL = f"""
WITH {TOKENS_CTE}
SELECT count(*) AS n, word FROM kept GROUP BY word
"""

TOP_KEYWORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT count(*) AS n, word FROM kept GROUP BY word ORDER BY n DESC, word ASC LIMIT 10
"""

SUBTITLE_TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_id, course_id, chapter_id, word FROM tokens
"""

FLAG_STOPWORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT DISTINCT word, word IN (SELECT word FROM stop) AS is_stopword FROM tokens
"""

DERIVE_STOPWORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word FROM tokens GROUP BY word
HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitle_lines)
"""

TOP_KEYWORDS_AUTO_STOP_SQL = f"""
WITH {TOKENS_CTE}, derived AS (
  SELECT word FROM tokens GROUP BY word
  HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitle_lines)
)
SELECT count(*) AS n, word FROM tokens WHERE word NOT IN (SELECT word FROM derived)
GROUP BY word ORDER BY n DESC, word ASC LIMIT 10
"""

TOP_KEYWORDS_BY_COURSE_SQL = f"""
WITH {TOKENS_CTE}, counts AS (
  SELECT course_id, word, count(*) AS n FROM kept GROUP BY course_id, word
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY n DESC, word ASC) AS rn FROM counts
)
SELECT course_id, CAST(rn AS INTEGER) AS rank, word, n FROM ranked WHERE rn <= 10
"""

WORD_COURSE_FREQUENCY_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(DISTINCT course_id) AS courses, count(DISTINCT chapter_id) AS chapters,
       count(*) AS n
FROM tokens GROUP BY word
"""

COURSE_VOCABULARY_SIZE_SQL = f"""
WITH {TOKENS_CTE}, line_counts AS (
  SELECT course_id, chapter_id, count(*) AS lines FROM subtitle_lines GROUP BY ALL
), chapter_words AS (
  SELECT course_id, chapter_id, count(*) AS tokens, count(DISTINCT word) AS distinct_words
  FROM kept GROUP BY ALL
), course_words AS (
  SELECT course_id, count(*) AS tokens, count(DISTINCT word) AS distinct_words
  FROM kept GROUP BY ALL
)
SELECT l.course_id, l.chapter_id, l.lines, coalesce(w.tokens, 0) AS tokens,
       coalesce(w.distinct_words, 0) AS distinct_words
FROM line_counts l LEFT JOIN chapter_words w USING (course_id, chapter_id)
UNION ALL
SELECT l.course_id, NULL AS chapter_id, CAST(sum(l.lines) AS BIGINT), coalesce(any_value(w.tokens), 0),
       coalesce(any_value(w.distinct_words), 0)
FROM line_counts l LEFT JOIN course_words w USING (course_id) GROUP BY l.course_id
"""

COURSE_KEYWORD_TFIDF_SQL = f"""
WITH {TOKENS_CTE}, counts AS (
  SELECT course_id, word, count(*) AS n FROM kept GROUP BY course_id, word
), sizes AS (
  SELECT course_id, sum(n) AS course_tokens FROM counts GROUP BY course_id
), spread AS (
  SELECT word, count(*) AS df FROM counts GROUP BY word
), weighted AS (
  SELECT c.course_id, c.word,
         (CAST(c.n AS DOUBLE) / s.course_tokens)
           * ln((SELECT count(DISTINCT course_id) FROM subtitle_lines) / CAST(p.df AS DOUBLE)) AS tfidf
  FROM counts c JOIN sizes s USING (course_id) JOIN spread p USING (word)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY tfidf DESC, word ASC) AS rn FROM weighted
)
SELECT course_id, CAST(rn AS INTEGER) AS rank, word, tfidf FROM ranked WHERE rn <= 10
"""

STOP_LIST_CHECK_SQL = r"""
SELECT word, count(*) AS copies,
       coalesce(regexp_full_match(word, '[a-z\t\n\x0B\f\r]*[a-z][a-z\t\n\x0B\f\r]*'), false) AS matchable
FROM stop_words GROUP BY word
"""

COURSE_SIMILARITY_BY_WORDS_SQL = f"""
WITH {TOKENS_CTE}, counts AS (
  SELECT course_id, word, count(*) AS n FROM kept GROUP BY course_id, word
), norms AS (
  SELECT course_id, sqrt(sum(n * n)) AS norm FROM counts GROUP BY course_id
), dots AS (
  SELECT a.course_id AS course_a, b.course_id AS course_b, sum(a.n * b.n) AS dot
  FROM counts a JOIN counts b ON a.word = b.word AND a.course_id < b.course_id GROUP BY 1, 2
)
SELECT d.course_a, d.course_b, d.dot / (na.norm * nb.norm) AS cosine
FROM dots d JOIN norms na ON d.course_a = na.course_id JOIN norms nb ON d.course_b = nb.course_id
WHERE d.dot / (na.norm * nb.norm) >= 0.5
"""

STRIP_NON_LETTERS_SQL = r"""
SELECT line_id, regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') AS line FROM subtitle_lines
"""

LOWERCASE_TEXT_SQL = r"""
SELECT line_id, lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS line FROM subtitle_lines
"""

EXPLODE_TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_id, word FROM pieces
"""

FILTER_NONBLANK_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_id, word FROM tokens
"""

ANTI_JOIN_STOPWORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_id, word FROM kept
"""

SCAN_WORD_LIST_SQL = """
SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
"""

SUBTITLE_PHRASES_SQL = r"""
WITH split AS (
  SELECT list_filter(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' '),
                     lambda w: regexp_matches(w, '[^\x00-\x20]')) AS t
  FROM subtitle_lines
), placed AS (
  SELECT t, unnest(range(1, len(t))) AS i FROM split
), stop AS (
  SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
), pairs AS (
  SELECT t[i] AS first_word, t[i + 1] AS second_word, count(*) AS n FROM placed GROUP BY ALL
), told AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE) AS a,
         CAST(sum(n) OVER (PARTITION BY second_word) AS DOUBLE) AS b, CAST(sum(n) OVER () AS DOUBLE) AS t
  FROM pairs WHERE first_word NOT IN (SELECT word FROM stop) AND second_word NOT IN (SELECT word FROM stop)
), scored AS (
  SELECT *, 2 * (n * ln(n * t / (a * b))
    + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
    + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
    + CASE WHEN t - a - b + n > 0
           THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END) AS score
  FROM told
)
SELECT first_word, second_word, n, score FROM scored WHERE n * t > a * b AND score >= 10.83
"""

SUBTITLE_SEARCH_INDEX_SQL = r"""
WITH trimmed AS (
  SELECT *, regexp_extract(line, '^\s*(\d{2}:\d{2}:\d{2},\d{3}) --> \d{2}:\d{2}:\d{2},\d{3}\s*$', 1) AS clock
  FROM subtitle_lines
), timed AS (
  SELECT *, last_value(CASE WHEN clock <> '' THEN CAST(clock[1:2] AS BIGINT) * 3600000 + CAST(clock[4:5] AS BIGINT) * 60000
                            + CAST(clock[7:8] AS BIGINT) * 1000 + CAST(clock[10:12] AS BIGINT) END IGNORE NULLS)
         OVER (PARTITION BY course_id, chapter_id ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING) AS at_ms
  FROM trimmed
), pieces AS (
  SELECT course_id, chapter_id, at_ms,
         unnest(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word
  FROM timed
)
SELECT word, course_id, chapter_id, count(*) AS n, min(at_ms) AS first_ms FROM pieces
WHERE regexp_matches(word, '[^\x00-\x20]')
  AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY word, course_id, chapter_id
"""

MISSPELLED_TERMS_SQL = r"""
WITH words AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(string_split_regex(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+')) AS word
    FROM subtitle_lines)
  WHERE length(word) >= 5 GROUP BY word
), near AS (
  SELECT a.word, a.n, b.word AS suggestion, b.n AS suggestion_n, levenshtein(a.word, b.word) AS edits
  FROM words a JOIN words b ON b.n >= 20 * a.n AND abs(length(a.word) - length(b.word)) <= 2
)
SELECT word, n, suggestion, suggestion_n, edits FROM near WHERE edits BETWEEN 1 AND 2
QUALIFY row_number() OVER (PARTITION BY word ORDER BY edits, suggestion_n DESC, suggestion) = 1
"""

GARBLED_SUBTITLES_SQL = r"""
WITH speech AS (
  SELECT course_id, chapter_id, list_filter(string_split_regex(
           lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS words
  FROM (SELECT DISTINCT * FROM subtitle_lines)
), pairs AS (
  SELECT course_id, chapter_id, unnest(words[:-2]) AS v, unnest(words[2:]) AS w FROM speech WHERE len(words) > 1
), counted AS (
  SELECT course_id, chapter_id, count(*) OVER (PARTITION BY v, w) AS n, count(*) OVER (PARTITION BY v) AS a,
         count(*) OVER (PARTITION BY w) / count(*) OVER () AS p
  FROM pairs
)
SELECT course_id, chapter_id, count(*) AS pairs, exp(avg(ln(p / ((n - 1 + 10 * p) / (a - 1 + 10))))) AS disorder
FROM counted GROUP BY course_id, chapter_id
"""

CHAPTER_SEARCH_SQL = rf"""
WITH {TOKENS_CTE}, index AS (
  SELECT word, course_id, chapter_id, count(*) AS n FROM kept GROUP BY ALL
), files AS (
  SELECT course_id, chapter_id, sum(n) AS length FROM index GROUP BY ALL
), rarity AS (
  SELECT word, ln(1 + ((SELECT count(*) FROM files) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity FROM index GROUP BY word
), asked AS (
  SELECT DISTINCT title AS question,
         unnest(string_split(lower(regexp_replace(title, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word
  FROM course_titles WHERE title IS NOT NULL
), scores AS (
  SELECT question, course_id, chapter_id,
         sum(rarity * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM files)))) AS score
  FROM asked JOIN index USING (word) JOIN rarity USING (word) JOIN files USING (course_id, chapter_id)
  GROUP BY ALL
)
SELECT question, row_number() OVER (PARTITION BY question ORDER BY round(score, 9) DESC, course_id, chapter_id) AS rank,
       course_id, chapter_id, score
FROM scores QUALIFY rank <= 10
"""
