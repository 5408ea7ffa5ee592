"""Merging legacy export views into the view log, keyed by the event triple.

An event is (user_id, chapter_id, viewed_at). The merged table holds one row per event
with the earliest receipt time seen in the log (NULL when only exports carry it) and a
flag telling whether an export line carried it. Merging is an aggregation keyed by the
triple, so applying the same batch twice leaves the table unchanged.

``upsert_events`` keeps the merged table on storage with one folder per batch. Readers merge
the folders by the same aggregation, so a batch never rewrites earlier files, whatever dates it
touches, and a write that stops half-way is mended by running its batch again. Earlier batches are
merged on storage from time to time, so reads don't grow with their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.sources import snapshots

EVENT_KEY = ["user_id", "chapter_id", "viewed_at"]


def view_events_from_log(views: DataFrame) -> DataFrame:
    """Log rows with all three key fields known, as (key..., received_at, from_export)."""
    return views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
                       & F.col("viewed_at").isNotNull()) \
        .select(*EVENT_KEY, "received_at", F.lit(False).alias("from_export"))


def view_events_from_exports(parsed: DataFrame) -> DataFrame:
    """Valid export lines with an exact time field, as (key..., received_at NULL, from_export)."""
    ok = parsed.where(F.col("reason").isNull() & F.col("viewed_at").isNotNull())
    return ok.select(*EVENT_KEY, F.lit(None).cast(parsed.schema["viewed_at"].dataType)
                     .alias("received_at"), F.lit(True).alias("from_export"))


def merge_events(events: DataFrame) -> DataFrame:
    """(user_id, chapter_id, viewed_at, first_received_at, in_export), one row per event."""
    return events.groupBy(*EVENT_KEY).agg(
        F.min("received_at").alias("first_received_at"),
        F.max(F.col("from_export").cast("int")).cast("boolean").alias("in_export"))


def _merge_stored(rows: DataFrame) -> DataFrame:
    """Merge stored events of several batches; each keeps the last batch that carried it."""
    return rows.groupBy(*EVENT_KEY).agg(F.min("first_received_at").alias("first_received_at"),
                                        F.max("in_export").alias("in_export"), F.max("batch").alias("batch"))


def upsert_events(table_path: str, batch_events: DataFrame, batch: int) -> None:
    """Merge a batch of events (log or export rows) into the table.

    Rows whose triple is already present update its receipt time and export flag; new triples
    are added. Running a batch again, under its own number or a new one, changes no result. Files
    are sorted by viewing time, so a reader of a few days skips most of their row groups.
    """
    merged = merge_events(batch_events).sortWithinPartitions("viewed_at")
    snapshots.append_batch(merged, table_path, batch, _merge_stored)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table over all batches so far."""
    rows = snapshots.read_batches(
        spark, table_path, "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz, "
                           "first_received_at timestamp_ntz, in_export boolean")
    return merge_events(rows.select(*EVENT_KEY, F.col("first_received_at").alias("received_at"),
                                    F.col("in_export").alias("from_export")))
