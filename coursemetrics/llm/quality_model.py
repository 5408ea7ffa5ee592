"""A quality classifier over document statistics.

Every text is reduced to a row of statistics. Gradient-boosted trees are grown on histograms of
these statistics and kept as flat arrays, one complete tree per row, so that a batch of
documents walks down all trees by numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.stored import stored
from coursemetrics.llm.words import WORD

STATISTICS = (
    "n_words", "mean_word_length", "upper_words", "capitalised_words", "distinct_words",
    "repeated_next", "top_word_share", "digits", "symbols", "exclamations", "bars", "stops",
    "n_lines", "repeated_lines", "unended_lines", "words_per_line")


def statistics(text: str) -> tuple[float, ...]:
    """The statistics of one text, shares where the name is a kind of word, line or mark."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip()]
    n, m = max(len(words), 1), max(len(lines), 1)
    counts = dict.fromkeys(words, 0)
    for word in words:
        counts[word] += 1
    share = lambda marks: sum(map(text.count, marks)) / n
    return (
        len(words), sum(map(len, words)) / n, sum(map(str.isupper, words)) / n,
        sum(map(str.istitle, words)) / n, len(counts) / n, sum(map(eq, words, words[1:])) / n,
        max(counts.values(), default=0) / n, share("0123456789"), share("#*$%&<>"), share("!"),
        share("|"), share(".,;:?"), len(lines), 1 - len(set(lines)) / m,
        sum(line.rstrip()[-1] not in '.!?"' for line in lines) / m, len(words) / m)


@dataclass
class BoostedTrees:
    """Trees of equal depth as arrays: node i's children are 2i+1 and 2i+2.

    ``cuts[f]`` are the histogram borders of feature f; a value goes right when its bin lies
    above the node's ``border``. ``leaves`` holds each tree's additions to the log-odds.
    """

    cuts: list[np.ndarray]
    feature: np.ndarray
    border: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        bins = np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, values.T)], axis=1)
        total, rows = np.full(len(values), self.start), np.arange(len(values))
        inner = self.feature.shape[1]
        for feature, border, leaves in zip(self.feature, self.border, self.leaves):
            node = np.zeros(len(values), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (bins[rows, feature[node]] > border[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4,
               rate: float = 0.15, bins: int = 64, ridge: float = 2.0) -> BoostedTrees:
    """Fit log-odds of label 1 by gradient boosting on histograms of ``bins`` quantile bins."""
    n, width = values.shape
    cuts = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T)], axis=1)
    inner = 2 ** depth - 1
    feature, border = np.zeros((trees, inner), np.int64), np.full((trees, inner), bins)
    leaves = np.zeros((trees, inner + 1))
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    total = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = labels - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-9)
            for f in range(width):
                at = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(at, w, count * bins).reshape(count, bins).cumsum(axis=1)
                        for w in (slope, bend))
                gain = (g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
                        - g[:, -1:] ** 2 / (h[:, -1:] + ridge))
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain.max(axis=1) > best)
                best[better] = gain.max(axis=1)[better]
                feature[t, first + better], border[t, first + better] = f, cut[better]
            node = 2 * node + 1 + (binned[np.arange(n), feature[t, node]] > border[t, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        leaves[t] = rate * g / (h + ridge)
        total += leaves[t][node - inner]
    return BoostedTrees(cuts, feature, border, leaves, start)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and one array of statistics per row; NULL counts as the empty text."""
    @F.arrow_udf("array<double>")
    def told(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t or "") for t in texts.to_pylist()], pa.list_(pa.float64()))

    return docs.select(id_col, told(text_col).alias("statistics"))


def score_quality(docs: DataFrame, labels: DataFrame, learnable, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  training_rows: int = 40_000) -> DataFrame:
    """Score every row's text from 0 to 1, higher where label 1 is likelier: ``id_col, score``.

    Labels are learned from rows for which the condition ``learnable`` on ``id_col`` holds;
    about ``training_rows`` of them, chosen by a hash, are fitted on the driver. NULL labels
    are skipped, conflicting labels of one id each count. Texts are read once; an empty text
    is scored like any other; with no usable label every score is 0.5.
    """
    told = stored(document_statistics(docs, id_col, text_col), "document-statistics")
    known = labels.select(id_col, F.col(label_col).cast("double").alias("label")).dropna().where(learnable)
    share = training_rows / max(known.count(), 1)
    picked = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30) < share
    rows = told.join(known.where(picked), id_col).select("statistics", "label").toPandas()
    model = None if rows.empty else grow_trees(
        np.stack(rows["statistics"]).astype(float), rows["label"].to_numpy(float))

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        if model is None or not len(values):
            return pa.array(np.full(len(values), 0.5))
        flat = values.flatten().to_numpy(zero_copy_only=False)
        return pa.array(model.scores(flat.reshape(len(values), len(STATISTICS))))

    return told.select(id_col, score("statistics").alias("score"))
