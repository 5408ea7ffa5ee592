"""Phrases of two or three words that occur together far more often than their parts suggest.

Phrase counts are read from a suffix tree over the words of all texts, three words deep. The tree
is never built whole. Its suffixes are grouped by the words that they begin with, so that each
group fits the memory of a task; a prefix with too many suffixes is lengthened by its next word.
Every task then builds the subtrees of one group on its own: equal suffixes are a leaf, and the
count of a shorter phrase is the total of the leaves below it.

Suffixes travel as arrays of word numbers with the words beside them, and equal ones from the same
stretch of text are merged first, so a phrase found everywhere costs one entry a stretch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coursemetrics.llm.stored import stored

#: Suffixes that one task builds subtrees from, about.
GROUP_SUFFIXES = 1_000_000
#: Characters of text whose suffixes are merged before they are sent on.
_STRETCH = 8_000_000
_SLOTS = 1 << 16
#: Phrases never run across these; as a word of its own, a full stop marks the end of a piece.
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)


@dataclass
class Stretch:
    """Words of some texts in one language: the different ones, and where each stands.

    Word 0 is the end of a piece.
    """

    lang: str
    words: list[bytes]
    ids: np.ndarray

    def hashes(self) -> np.ndarray:
        seed = crc32(self.lang.encode("utf-8"))
        return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in self.words), np.uint64, len(self.words))


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretch]:
    """All texts, given as columns ``lang`` and ``text``, in stretches of bounded size."""
    held, size = defaultdict(list), 0

    def told() -> Iterator[Stretch]:
        for lang, texts in held.items():
            ends = b" . ".join(t.encode("utf-8").lower().translate(_ENDS).replace(b".", b" . ") for t in texts)
            found = [b".", *ends.split(), b".", b"."]
            number = {word: i for i, word in enumerate(dict.fromkeys(found))}
            yield Stretch(lang, list(number), np.fromiter(map(number.__getitem__, found), np.int64, len(found)))
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held[lang].append(text)
            size += len(text)
            if size > _STRETCH:
                yield from told()
                size = 0
    yield from told()


def leaves(first: np.ndarray, second: np.ndarray, third: np.ndarray, counts: np.ndarray | None,
           width: int) -> tuple[np.ndarray, ...]:
    """The different suffixes of three words below ``width``, in order, and their total counts."""
    heads, head = np.unique(first * width + second, return_inverse=True)
    found, leaf = np.unique(head * width + third, return_inverse=True)
    head = heads[found // width]
    return head // width, head % width, found % width, np.bincount(leaf, counts, len(found)).astype(np.int64)


def suffixes(stretch: Stretch) -> tuple[np.ndarray, ...]:
    """The different suffixes of a stretch, cut after three words or at the end of a piece."""
    first, second, third = stretch.ids[:-2], stretch.ids[1:-1], stretch.ids[2:]
    begins = first > 0
    first, second, third = first[begins], second[begins], third[begins]
    return leaves(first, second, np.where(second > 0, third, 0), None, len(stretch.words))


@dataclass
class Grouping:
    """Which group builds the subtree that a suffix belongs to.

    Slots are hashes of the first word. A small slot shares a cell with others; a large one is
    dealt over several cells by the second word. A cell that is still too large is dealt over
    several groups by the third word.
    """

    start: np.ndarray
    parts: np.ndarray
    group_start: np.ndarray
    group_parts: np.ndarray

    @classmethod
    def of_slots(cls, sizes: np.ndarray, most: int) -> Grouping:
        parts = -(-sizes // most)
        large = parts > 1
        shared = np.where(large, 0, sizes).cumsum() // most
        dealt = np.where(large, parts, 0)
        start = np.where(large, shared[-1] + 1 + dealt.cumsum() - dealt, shared)
        cells = int(shared[-1] + 1 + dealt.sum())
        return cls(start, np.maximum(parts, 1), np.arange(cells), np.ones(cells, np.int64))

    def split(self, cell_sizes: np.ndarray, most: int) -> Grouping:
        """Cells well over ``most`` suffixes become several groups."""
        parts = np.where(cell_sizes > 2 * most, -(-cell_sizes // most), 1)
        return Grouping(self.start, self.parts, parts.cumsum() - parts, parts)

    def cells(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        slot = (first % np.uint64(_SLOTS)).astype(np.int64)
        return self.start[slot] + ((second >> np.uint64(16)) % self.parts[slot].astype(np.uint64)).astype(np.int64)

    def groups(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        cell = self.cells(first, second)
        return self.group_start[cell] + (third % self.group_parts[cell].astype(np.uint64)).astype(np.int64)

    def parted(self) -> np.ndarray:
        """Per group, whether suffixes with the same two first words may lie in other groups."""
        return np.repeat(self.group_parts > 1, self.group_parts)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang, phrase, slot, n`` of every word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in stretches(batches):
            n = np.bincount(s.ids, minlength=len(s.words))[1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s.lang] * len(n), pa.string()), pa.array([w.decode("utf-8") for w in s.words[1:]], pa.string()),
                 pa.array((s.hashes()[1:] % np.uint64(_SLOTS)).astype(np.int32)), pa.array(n)],
                ["lang", "phrase", "slot", "n"])

    return stored(texts.mapInArrow(counted, "lang string, phrase string, slot int, n long")
                  .groupBy("lang", "phrase").agg(F.min("slot").alias("slot"), F.sum("n").alias("n")), "word-counts")


def _totals(rows: DataFrame, key: str, size: int) -> np.ndarray:
    """Sums of ``n`` by a small whole number, as an array."""
    found = rows.groupBy(key).agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[found[key]] = found["n"]
    return out


def _grouping(texts: DataFrame, words: DataFrame, most: int) -> Grouping:
    """Groups of about ``most`` suffixes. Texts are read for it only if some word has more."""
    grouping = Grouping.of_slots(_totals(words, "slot", _SLOTS), most)
    if (grouping.parts == 1).all():
        return grouping
    cells = len(grouping.group_parts)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in stretches(batches):
            hashes = s.hashes()
            first, second, _, n = suffixes(s)
            sizes = np.bincount(grouping.cells(hashes[first], hashes[second]), n, cells).astype(np.int64)
            held = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sizes[held])], ["cell", "n"])

    return grouping.split(_totals(texts.mapInArrow(counted, "cell long, n long"), "cell", cells), most)


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, most: int = GROUP_SUFFIXES) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of two and three words found ``least`` times or more."""
    grouping = _grouping(texts, words, most)
    parted = grouping.parted()

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in stretches(batches):
            hashes, found = s.hashes(), np.stack(suffixes(s))
            group = grouping.groups(*hashes[found[:3]])
            order = np.argsort(group, kind="stable")
            group, found = group[order], found[:, order]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            rows = []
            for part in np.split(found, starts[1:], axis=1) if len(starts) else ():
                # The end of a piece keeps number 0.
                used, own = np.unique(np.append(part[:3], 0), return_inverse=True)
                own = np.vstack([own[:-1].reshape(3, -1), part[3]])
                rows.append((b" ".join(map(s.words.__getitem__, used)), own.astype(np.int32).tobytes()))
            names, numbers = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[starts]), pa.array([s.lang] * len(rows), pa.string()), pa.array(names, pa.binary()),
                 pa.array(numbers, pa.binary())], ["group", "lang", "words", "suffixes"])

    def built(group: pd.DataFrame) -> pd.DataFrame:
        out, least_head = [], 1 if parted[group["group"].iloc[0]] else least
        for lang, rows in group.groupby("lang"):
            number, found = {b".": 0}, []
            for names, numbers in zip(rows["words"], rows["suffixes"]):
                own = np.array([number.setdefault(w, len(number)) for w in names.split(b" ")])
                part = np.frombuffer(numbers, np.int32).reshape(4, -1)
                found.append(np.vstack([own[part[:3]], part[3]]))
            words, width = [w.decode("utf-8") for w in number], len(number)
            first, second, third, n = leaves(*np.hstack(found), width)
            heads, head = np.unique(first * width + second, return_inverse=True)
            totals = np.bincount(head, n, len(heads)).astype(np.int64)
            for i in np.flatnonzero((heads % width > 0) & (totals >= least_head)):
                out.append((lang, f"{words[heads[i] // width]} {words[heads[i] % width]}", 2, totals[i]))
            for i in np.flatnonzero((third > 0) & (n >= least)):
                out.append((lang, f"{words[first[i]]} {words[second[i]]} {words[third[i]]}", 3, n[i]))
        return pd.DataFrame(out, columns=["lang", "phrase", "size", "n"])

    return stored(texts.mapInArrow(dealt, "group long, lang string, words binary, suffixes binary")
                  .groupBy("group").applyInPandas(built, "lang string, phrase string, size int, n long")
                  .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")


def collocations(docs: DataFrame, least: int = 10, absorbed: int = 50, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang", group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase and ``n`` all words of the language. A phrase is cut in two where that
    makes it look least surprising; ``l`` and ``r`` count the two parts, and the score is a million
    times a²/(l·r), rounded down. Phrases found fewer than ``least`` times are left out, and so are
    those that mostly stand inside a longer one: one with at least ``absorbed`` percent of their count.

    Only ASCII letters are lower-cased. A NULL language is ``und``; NULL, empty and wordless texts
    have no phrases; repeated rows count again; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    words = _word_counts(texts)
    phrases = phrase_counts(texts, words, least, group_suffixes)
    parts = stored(words.where(F.col("n") >= least).select("lang", "phrase", "n")
                   .union(phrases.where("size = 2").select("lang", "phrase", "n")), "phrase-parts")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).selectExpr(
        "lang", "phrase", "size", "n AS a", "k", "substring_index(phrase, ' ', k) AS left_part",
        "substring_index(phrase, ' ', k - size) AS right_part")
    for side, name in (("left_part", "l"), ("right_part", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = (cut.withColumn("score", F.expr(
        "CAST(a AS DECIMAL(19,0)) * a * 1000000 DIV (CAST(l AS DECIMAL(19,0)) * r)"))
        .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (phrases.where("size = 3").select("lang", "n", F.explode(F.expr(
        "array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return (ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
