"""From raw documents to a mixed, encoded training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written and
read back before the next stage. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.llm.byte_bpe import ByteBpe
from coursemetrics.llm.language_id import fit_language_model, predicted_language
from coursemetrics.llm.near_duplicates import drop_near_duplicates
from coursemetrics.llm.personal_data import redact_personal_data
from coursemetrics.llm.source_mix import mix_sources, mixture_plan
from coursemetrics.llm.stored import stored
from coursemetrics.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; texts without a letter
    and texts far from every language go. Without any labelled document, all stay."""
    model = fit_language_model(docs)
    return docs.where(~predicted_language(model, "text")["rejected"]) if model.languages else docs


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data in their texts replaced by marks."""
    return redact_personal_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources uses them, each with its place in it.

    Stored files are not read back in order, so ``mix_position`` stays beside the columns of the
    documents; whoever trains on the result reads it by that column.
    """
    mixed = mix_sources(docs, mixture_plan(docs))
    return (mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
            .select(*docs.columns, "mix_position"))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and its place in the mixture."""
    codec = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", "source", "mix_position", codec.encode("text").alias("token_ids"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("personal data", without_personal_data),
    ("source mixture", mixed_sources),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
