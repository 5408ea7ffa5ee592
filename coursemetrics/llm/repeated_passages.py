"""Removal of passages that repeat across documents.

A passage is a window of consecutive words. Hashing every window of a corpus would move several
times its size, so short anchors are hashed first, and only at positions of a difference cover:
residues chosen so that any two occurrences of a long enough match, however they are aligned,
have a common offset at which both lie on the cover. Windows around anchors that two documents
share are then hashed in full, by two independent hashes, and words are removed where a
document with a smaller id has the same window.

Rows with the same hash are combined within each batch before they are shuffled, so a passage
found in a third of all documents costs one row a batch. Only texts that share an anchor, and then
those with a repeated window, are shuffled themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coursemetrics.llm.few import join_few
from coursemetrics.llm.stored import stored
from coursemetrics.llm.words import WORD

#: Residues modulo the period whose differences give every residue.
COVERS = {31: (1, 5, 11, 24, 25, 27), 13: (0, 1, 3, 9), 7: (0, 1, 3), 3: (0, 1), 1: (0,)}
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_PART_ROWS = 1_000_000
_ROWS = "key long, key2 long, doc long, row int, start int, sure boolean"


def anchor_cover(width: int) -> tuple[int, tuple[int, ...], int]:
    """Period, residues and anchor length for windows of ``width`` words."""
    period = max(p for p in COVERS if p <= max(1, 2 * width // 3))
    return period, COVERS[period], width - period + 1


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


class WindowHashes:
    """Hashes of windows of one document by sums of word hashes times powers of a base."""

    def __init__(self, words: list[str], base: int):
        n = len(words)
        self.inverse = np.full(n + 1, _inverse(base), np.uint64)
        self.inverse[0] = 1
        self.inverse = np.multiply.accumulate(self.inverse)
        powers = np.full(n + 1, base, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(own * powers[:-1], dtype=np.uint64)))

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        h = (self.sums[starts + width] - self.sums[starts]) * self.inverse[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (h ^ (h >> np.uint64(29))).view(np.int64)


def _combined(keys, keys2, docs, rows, starts, mutual: bool) -> pa.RecordBatch:
    """Rows to shuffle for the windows of one batch.

    Windows that a smaller document of the same batch has are sure already and get a key of
    their own; the others are compared across batches. With ``mutual``, the smallest document
    is sure as well once any other has the window. Rows stay in the order of documents, in which
    they compress best.
    """
    order = np.lexsort((docs, keys2, keys))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (np.diff(keys[order]) != 0) | (np.diff(keys2[order]) != 0)
    first = order[fresh]
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(fresh) - 1
    later = docs > docs[first][group] if len(first) else np.zeros(0, bool)
    sure = later.copy()
    if mutual and len(first):
        sure |= np.bincount(group, later)[group] > 0
    spread = (docs * 0x9E3779B1 + starts).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(later, spread, keys)), pa.array(np.where(later, -1 - starts, keys2).astype(np.int64)),
         pa.array(docs), pa.array(rows), pa.array(starts.astype(np.int32)), pa.array(sure)],
        ["key", "key2", "doc", "row", "start", "sure"])


def _found(batch: pa.RecordBatch, starts_of, width: int, mutual: bool, both: bool) -> Iterator[pa.RecordBatch]:
    """Combined window rows of a batch, in parts of bounded size."""
    parts, held = [], 0
    for i, (doc, row, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc", "row", "text")))):
        words = WORD.findall(text)
        starts = starts_of(i, len(words))
        if not len(starts):
            continue
        keys = WindowHashes(words, _BASES[0]).at(starts, width)
        keys2 = WindowHashes(words, _BASES[1]).at(starts, width) if both else np.zeros(len(starts), np.int64)
        parts.append((keys, keys2, np.full(len(starts), doc), np.full(len(starts), row, np.int32), starts))
        held += len(starts)
        if held > _PART_ROWS:
            yield _combined(*map(np.concatenate, zip(*parts)), mutual)
            parts, held = [], 0
    if parts:
        yield _combined(*map(np.concatenate, zip(*parts)), mutual)


def _replies(rows: DataFrame, met: str) -> DataFrame:
    """Per document, the starts of its windows that are sure or for which ``met`` holds."""
    alike = Window.partitionBy("key", "key2")
    compared = rows.withColumns({"least": F.min("doc").over(alike), "most": F.max("doc").over(alike)})
    return (compared.where(F.col("sure") | F.expr(met)).groupBy("doc", "row")
            .agg(F.collect_list("start").alias("starts")))


def repeated_window_starts(docs: DataFrame, width: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``doc, row, starts``: the windows of each document that a smaller id's document has.

    ``row`` is a hash of the text, which tells apart repeated ids. Rows without an id or text
    take no part.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("row"),
                        F.col(text_col).alias("text")).dropna()
    period, residues, length = anchor_cover(width)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def covered(_, n: int) -> np.ndarray:
            if n < width:
                return np.zeros(0, np.int64)
            starts = np.add.outer(np.arange(0, n, period), residues).ravel()
            return starts[starts <= n - length]
        for batch in batches:
            yield from _found(batch, covered, length, True, False)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch["starts"]

            def around(i: int, n: int) -> np.ndarray:
                """Starts of the windows that hold a shared anchor."""
                at = np.asarray(shared[i].values)
                change = np.zeros(n + 1, np.int64)
                np.add.at(change, np.maximum(at - (width - length), 0), 1)
                np.add.at(change, at + 1, -1)
                return np.flatnonzero(np.cumsum(change)[:max(n - width + 1, 0)])
            yield from _found(batch, around, width, False, True)

    shared = stored(_replies(texts.mapInArrow(anchors, _ROWS), "least < most"), "shared-anchors")
    near = join_few(texts, shared, ["doc", "row"])
    return stored(_replies(near.mapInArrow(windows, _ROWS), "least < doc"), "repeated-windows")


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Each row's text without the words that stand in a window of ``width`` words which also
    starts in a document with a smaller id: ``id_col, n_words, n_removed, kept_text``.

    Kept words are joined by single spaces. Windows are judged on the texts as given. NULL
    texts have no words; rows without an id keep theirs; repeats of an id are not compared with
    each other. An empty table gives an empty result; other columns are ignored.
    """
    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def kept(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, repeated in zip(texts.to_pylist(), starts):
            words = WORD.findall(text or "")
            total = len(words)
            if repeated.is_valid:
                at, change = np.asarray(repeated.values), np.zeros(total + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + width, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            out.append((total, total - len(words), " ".join(words)))
        columns = list(zip(*out)) or [[]] * 3
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
            ["n_words", "n_removed", "kept_text"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("row"),
                        F.col(text_col).alias("text"))
    joined = join_few(texts, repeated_window_starts(docs, width, id_col, text_col), ["doc", "row"], "left")
    return joined.select(F.col("id").alias(id_col), kept("text", "starts").alias("r")).select(id_col, "r.*")
