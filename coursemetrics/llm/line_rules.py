"""Rule-based cleaning of documents, line by line first.

Every line is held against three rules; a line that breaks one is removed:

* punctuation: more than a sixth of its visible characters, and over four of them, are
  punctuation or symbols;
* navigation: at least two of its words, and over a fifth of them, are bare separators, as in
  menus and breadcrumbs;
* boilerplate: it recurs across many unlike documents, as licences, cookie notices and site
  furniture do in every language. Case, digits and the space around a line don't matter.

Near-copies share their lines too, but not because these are boilerplate. A line is therefore found with
a sign of the rest of its document: the least hash of two neighbouring words, which near-copies mostly
have in common. It is boilerplate only if it has many signs, and at least half as many as documents.
Every task is told all boilerplate lines, so that texts stay where they are read. Only where there are
too many of these lines to hold is each text joined to its own.

A document is rejected when too many of its words stood in removed lines, or when it fails
the base rules on length and repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.stored import stored
from coursemetrics.llm.words import WORD, word_numbers

#: Signs that a line must be found with to be boilerplate, and its least characters.
BOILERPLATE_SIGNS, _LINE_LENGTH = 10, 12
#: The most boilerplate lines, eight bytes each, that every task is told.
TOLD_LINES = 500_000
SEPARATORS = frozenset("| > » › • · / - – — :: >> ||".split())
PUNCTUATION = regex.compile(r"[\p{P}\p{S}]")
#: The same for ASCII text, and a quick look at what could be punctuation in any other.
_ASCII_MARKS, _NO_LETTERS = re.compile(r"[!-/:-@\[-`{-~]"), re.compile(r"[^\w\s]|_")
_DIGITS = str.maketrans("123456789", "000000000")
SYMBOLS = "#*$%&|<>"
_REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_lines_removed long, n_words_removed long, clean_text string")


def punctuation_marks(line: str) -> int:
    if line.isascii():
        return len(_ASCII_MARKS.findall(line))
    most = len(_NO_LETTERS.findall(line))
    return len(PUNCTUATION.findall(line)) if most > 1 else most


def line_fault(line: str, words: list[str]) -> str | None:
    """The rule that a line breaks by itself, if any."""
    marks = punctuation_marks(line)
    if marks > 4:
        bars = sum(w in SEPARATORS for w in words)
        if bars >= 2 and 5 * bars > len(words):
            return "navigation"
        if 6 * marks > sum(map(len, words)):
            return "punctuation"
    elif marks >= 2 and 5 * sum(w in SEPARATORS for w in words) > max(len(words), 9):
        return "navigation"
    return None


def line_hash(line: str) -> int | None:
    """What a line is recognised by in other documents, or None for short ones."""
    plain = line.strip().lower().translate(_DIGITS)
    return xxhash.xxh3_64_intdigest(plain.encode("utf-8")) - (1 << 63) if len(plain) >= _LINE_LENGTH else None


def signs_of_lines(text: str) -> tuple[list[int], list[int]]:
    """The hash of each line that is long enough, and the least hash of two neighbouring words that
    begin in any other line."""
    lines = [(line, own) for line in text.split("\n") if (own := WORD.findall(line))]
    words = [w for _, own in lines for w in own]
    if not words:
        return [], []
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = (h * np.uint64(0x9E3779B97F4A7C15) + np.roll(h, -1)) * np.uint64(0xD6E8FEB86659FD93)
    ends = np.cumsum([len(own) for _, own in lines])
    least = np.minimum.reduceat((pairs ^ (pairs >> np.uint64(32))) >> np.uint64(1), np.append(0, ends[:-1])).tolist()
    first, second = sorted([*least, 0] if len(least) < 2 else least)[:2]
    told = {h: second if own == first else first for (line, _), own in zip(lines, least) if (h := line_hash(line)) is not None}
    return list(told), list(told.values())


def lines_of_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``text_hash, line, sign``: each line of a text by its hash, with a sign of the text's other lines."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for of, text in zip(batch["text_hash"].to_pylist(), batch["text"].to_pylist()):
                found, others = signs_of_lines(text)
                if found:
                    rows.append((np.full(len(found), of), np.array(found), np.array(others)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["text_hash", "line", "sign"])

    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).where("text is not null")
    return stored(texts.mapInArrow(lines, "text_hash long, line long, sign long").distinct(), "lines")


def boilerplate_lines(held: DataFrame, signs: int = BOILERPLATE_SIGNS) -> DataFrame:
    """``line``: the hashes of those lines of ``lines_of_texts`` that are boilerplate."""
    return stored(held.groupBy("line", "sign").agg(F.count("*").alias("n"))
                  .groupBy("line").agg(F.count("*").alias("signs"), F.sum("n").alias("n"))
                  .where((F.col("signs") >= signs) & (2 * F.col("signs") >= F.col("n"))).select("line"), "common-lines")


def repeated_words(words: list[str], width: int = 5) -> int:
    """Words that stand in a window of ``width`` words found at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids, distinct = word_numbers(words)
    codes, size = ids[:n], distinct
    for k in range(1, width):
        if size * distinct >= 2 ** 62:
            _, codes = np.unique(codes, return_inverse=True)
            size = int(codes.max()) + 1
        codes, size = codes * distinct + ids[k:k + n], size * distinct
    _, codes, counts = np.unique(codes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[codes] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def report(text: str, boilerplate: set[int] | frozenset[int]) -> tuple:
    """All figures of one text, in the order of the report's columns."""
    words, seen, dup_lines, lost, kept = [], set(), 0, 0, []
    lines = text.split("\n")
    for line in lines:
        own = WORD.findall(line)
        if own:
            dup_lines += line in seen
            seen.add(line)
            words += own
            if boilerplate and line_hash(line) in boilerplate or line_fault(line, own):
                lost += len(own)
                continue
        kept.append(line)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), dup_lines,
            repeated_words(words), len(lines) - len(kept), lost, "\n".join(kept))


def clean_lines(docs: DataFrame, max_lost: float = 0.5, id_col: str = "doc_id",
                text_col: str = "text", told_lines: int = TOLD_LINES) -> DataFrame:
    """One row per document: its figures, ``base_failed``, ``kept`` and ``clean_text``.

    ``kept`` is false for texts of under 10 words, texts with over 20% of their words in
    repeated five-word windows, and texts that lose over ``max_lost`` of their words with the
    removed lines. NULL and empty texts have no words, so they are not kept. Repeated rows
    get a row each; an empty table gives an empty result; other columns are ignored. With over
    ``told_lines`` boilerplate lines, texts are shuffled to meet their own; the result is the same.
    """
    held = lines_of_texts(docs, text_col)
    common = boilerplate_lines(held)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    if common.count() <= told_lines:
        known = frozenset(common.toArrow()["line"].to_pylist())
        texts = texts.withColumn("lines", F.lit(None).cast("array<long>"))
    else:
        known = frozenset()
        own = held.join(common, "line").groupBy("text_hash").agg(F.collect_list("line").alias("lines"))
        texts = texts.join(stored(own, "boilerplate"), "text_hash", "left")

    @F.arrow_udf(_REPORT)
    def figures(texts: pa.Array, lines: pa.Array) -> pa.Array:
        told = (report(t or "", known or set(found or ())) for t, found in zip(texts.to_pylist(), lines.to_pylist()))
        columns = list(zip(*told)) or [[]] * 8
        names = [part.split()[0] for part in _REPORT.split(",")]
        arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.string())]
        return pa.StructArray.from_arrays(arrays, names)

    told = texts.select(F.col("id").alias(id_col), figures("text", "lines").alias("r")).select(id_col, "r.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return told.withColumns({
        "base_failed": failed,
        "kept": ~failed & (F.col("n_words_removed") <= max_lost * F.col("n_words"))})
