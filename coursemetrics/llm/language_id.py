"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of hashed byte trigrams, scaled to length one. Each language
has several centroids, clustered from its labelled texts, and a text gets the language of the
centroid with the highest cosine. Texts that lie farther from every centroid than held-out texts
of that language and of like length are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.stored import stored

BINS = 1 << 13
UNKNOWN = "und"
_LENGTH_CLASSES = 40
#: Texts of each half of a language's sample that the cut-offs are measured on.
_HELD_OUT = 300
#: Lower-cased ASCII letters and all bytes of other characters stay; the rest becomes a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(texts: list[str]) -> np.ndarray:
    """One row per text: how often each hashed trigram of its lower-cased words occurs."""
    out = np.zeros((len(texts), BINS), np.float32)
    for row, text in zip(out, texts):
        words = text.lower().encode("utf-8").translate(_LETTERS).split()
        b = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
        if len(b) > 2:
            codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(19)
            row += np.bincount(codes, minlength=BINS)
    return out


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.maximum(length, 1e-12)


def length_class(counts: np.ndarray) -> np.ndarray:
    """Texts of like length: half-powers of two of the number of trigrams."""
    return np.minimum(2 * np.log2(1 + counts.sum(axis=1)), _LENGTH_CLASSES - 1).astype(int)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of length one from spherical k-means, seeded by far-apart texts."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids.astype(np.float32)


@dataclass
class LanguageModel:
    """Centroids with their languages, trigram weights, and the least cosine that each
    language's texts of a length class may have."""

    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        names, scores, rejected = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for start in range(0, len(lettered) if self.languages else 0, 256):
            rows = lettered[start:start + 256]
            counts = trigram_counts([texts[i] for i in rows])
            cosines = unit_vectors(counts, self.idf) @ self.centroids.T
            best = cosines.argmax(axis=1)
            for i, c, cosine, size in zip(rows, best, cosines.max(axis=1), length_class(counts)):
                own = self.owner[c]
                names[i] = self.languages[own]
                scores[i] = float(np.clip(cosine, 0, 1))
                rejected[i] = bool(cosine < self.least[own, size])
        return names, scores, rejected


def _held_out_cosines(texts: list[str], vectors: np.ndarray, idf: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Cosines and length classes of texts, and of ever shorter beginnings of them, to centroids
    of the other half of the texts."""
    cosines, sizes = [np.zeros(0)], [np.zeros(0, int)]
    for half in (0, 1) if len(texts) > 1 else ():
        centroids = cluster(vectors[1 - half::2], k)
        held = texts[half::2][:_HELD_OUT]
        while held:
            counts = trigram_counts(held)
            cosines.append((unit_vectors(counts, idf) @ centroids.T).max(axis=1))
            sizes.append(length_class(counts))
            held = [t[:len(t) * 7 // 10] for t in held if len(t) > 4]
    return np.concatenate(cosines), np.concatenate(sizes)


def _least_cosines(cosines: np.ndarray, sizes: np.ndarray, quantile: float) -> np.ndarray:
    """Per length class a cosine as far below the low ``quantile`` as that is below the median.

    A class of under 20 texts is joined by the next shorter ones; where all of those are too few,
    nothing is rejected.
    """
    least = np.zeros(_LENGTH_CLASSES)
    for size in range(_LENGTH_CLASSES):
        shortest = next((s for s in range(size, -1, -1) if ((sizes >= s) & (sizes <= size)).sum() >= 20), None)
        if shortest is not None:
            low, middle = np.quantile(cosines[(sizes >= shortest) & (sizes <= size)], [quantile, 0.5])
            least[size] = max(0.0, 2 * low - middle)
    return least


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       centroids_per_language: int = 4, texts_per_language: int = 2000,
                       quantile: float = 0.05) -> LanguageModel:
    """Learn from the rows with a text and a language.

    About ``texts_per_language`` different texts of each language, chosen by a hash of their content,
    are used in full; the model holds one entry per language and centroid. The cosines below which
    a text is rejected follow from the low ``quantile`` of held-out texts; a language with a single
    text rejects nothing. Without any usable row the model knows no language.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BINS)), np.zeros(0, int), np.ones(BINS), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)])
    sample = stored(usable.where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30) < share[F.col("lang")])
        .dropDuplicates(["lang", "text"]),
        "language-sample")

    def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                found = (trigram_counts(batch["text"].tolist()[start:start + 256]) > 0).sum(axis=0)
                yield pd.DataFrame({"bin": np.arange(BINS), "n": found})

    found = (sample.select("text").mapInPandas(document_frequencies, "bin int, n long")
             .groupBy("bin").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(BINS)
    frequency[found["bin"]] = found["n"]
    idf = np.log((1 + sample.count()) / (1 + frequency)).astype(np.float32) + 1

    def centroids_of(texts: pd.DataFrame) -> pd.DataFrame:
        rows = texts["text"].tolist()
        vectors = unit_vectors(trigram_counts(rows), idf)
        found = cluster(vectors, centroids_per_language)
        least = _least_cosines(*_held_out_cosines(rows, vectors, idf, centroids_per_language), quantile)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(found),
                             "least": [least] * len(found)})

    learned = (sample.groupBy("lang")
               .applyInPandas(centroids_of, "lang string, centroid array<float>, least array<double>")
               .toPandas().sort_values("lang", kind="stable"))
    languages = sorted(learned["lang"].unique())
    owner = np.searchsorted(languages, learned["lang"])
    least = np.stack([learned["least"].iloc[np.argmax(owner == i)] for i in range(len(languages))])
    return LanguageModel(languages, np.stack(learned["centroid"]), owner, idf, least)


def predicted_language(model: LanguageModel, text: str | Column) -> Column:
    """A struct of ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    NULL texts and texts without a letter are ``und`` with score 0 and rejected.
    """
    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores, rejected = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang_pred", "score", "rejected"])

    return identify(text)
