"""The operators of this subpackage over a folder of tables, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.llm import (
    byte_bpe, collocations, importance_sampling, jaccard_join, language_id, line_rules, near_duplicates,
    personal_data, quality_model, repeated_passages, source_mix, token_counts, vector_search)
from coursemetrics.session import checkpoint_root
from coursemetrics.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _id_remainder(divisor: int) -> Column:
    """Remainder of a checksum of the document id as text, which decides held-out rows; a
    NULL id has remainder 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it is kept once
    lines that break a rule are gone."""
    return line_rules.clean_lines(read_table(spark, tables_dir, "documents")).drop("clean_text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _id_remainder(3) == 1
    model = language_id.fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.predicted_language(model, "text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          cache_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``.

    Without a ``cache_dir``, counts are kept in the shared checkpoint folder, one cache per
    tables folder.
    """
    own = hashlib.sha256(tables_dir.encode("utf-8")).hexdigest()[:16]
    counts = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir),
        cache_dir or f"{checkpoint_root(spark)}/coursemetrics/token-counts-{own}")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    codec = byte_bpe.ByteBpe(spark, _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    told = (read_table(spark, tables_dir, "documents")
            .select("doc_id", codec.round_trip("text").alias("r")).select("doc_id", "r.*"))
    return told.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    held_out = _id_remainder(5) == 0
    scored = quality_model.score_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return vector_search.nearest_neighbours(
        read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, tables_dir, "documents")).drop("text_hash")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every use of a document in a mixture that flattens the sources' shares."""
    docs = read_table(spark, tables_dir, "documents")
    return (source_mix.mix_sources(docs, source_mix.mixture_plan(docs))
            .select("doc_id", "source", "mix_pass", "mix_weight", "mix_position"))


def _spans_text(spans: str | Column) -> Column:
    names = F.array(*map(F.lit, personal_data.KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(_spans_text("found"), 256).alias("base_sha256"),
                        _spans_text(F.array_sort(F.concat("found", "learned"))).alias("spans"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, and those removed as passages of an earlier document."""
    return (repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the quarter drawn."""
    return importance_sampling.resample(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles of every document, and its group of documents that overlap by 85%."""
    return jaccard_join.jaccard_groups(read_table(spark, tables_dir, "documents"))
