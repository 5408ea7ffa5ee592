"""Token counts with a cache of what was counted before.

A count is stored under two digests: of the normalised content and of the tokenizer file, so
another version of the tokenizer never meets old counts. A run joins its texts to the stored
counts, encodes each distinct text without one exactly once, and appends those counts.

Normalised content is the text with U+2581 written as a space, as the tokenizer itself treats
both alike; NULL counts as the empty text.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.llm.stored import stored

_CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


class _Counter:
    """Counts tokens by the file's own library, opened on first use in each worker."""

    def __init__(self, model: bytes, kind: str):
        self.model, self.kind, self.encoder = model, kind, None

    def __getstate__(self):
        return {"model": self.model, "kind": self.kind, "encoder": None}

    def __call__(self, texts: list[str]) -> list[int]:
        if self.encoder is None:
            self.encoder = (
                sentencepiece.SentencePieceProcessor(model_proto=self.model)
                if self.kind == ".model" else tokenizers.Tokenizer.from_str(self.model.decode("utf-8")))
        if self.kind == ".model":
            return [len(self.encoder.encode(t, num_threads=1)) for t in texts]
        return [len(self.encoder.encode(t, add_special_tokens=False).ids) for t in texts]


def normalised(text: str | Column, kind: str) -> Column:
    """The text as the cache identifies it."""
    plain = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    return F.translate(plain, "▁", " ") if kind == ".model" else plain


def _stored_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version, one row per content.

    Two runs that met the same text at once may both have stored it, with the same count.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], _CACHE_SCHEMA).select("content", "n_tokens")
    rows = spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir)
    return (rows.where(F.col("tokenizer") == version)
            .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every row's whole text: ``id_col, n_bytes, n_tokens``.

    ``tokenizer_file`` is a sentencepiece ``.model`` or a tokenizers ``.json``; no begin, end
    or other special tokens are added. ``cache_dir`` is a folder that all executors share; it
    is made on first use. Repeated rows are counted once and returned each; an empty table
    gives an empty result; other columns are ignored.
    """
    spark, kind = docs.sparkSession, os.path.splitext(tokenizer_file)[1]
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    counter = spark.sparkContext.broadcast(_Counter(model, kind))

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value(texts.to_pylist()), pa.int64())

    text = normalised(text_col, kind)
    sized = stored(docs.select(
        F.col(id_col), F.sha2(text, 256).alias("content"),
        F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes")),
        "token-digests")
    misses = (docs.select(F.sha2(text, 256).alias("content"), text.alias("text"))
              .join(_stored_counts(spark, cache_dir, version), "content", "left_anti")
              .groupBy("content").agg(F.first("text").alias("text")))
    (misses.select("content", F.lit(version).alias("tokenizer"), n_tokens("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_dir))
    # Stored on its own, so that Spark can split the rows of a very common text when it joins them.
    counts = stored(_stored_counts(spark, cache_dir, version), "known-counts")
    return (sized.join(counts, "content")
            .select(id_col, "n_bytes", "n_tokens"))
