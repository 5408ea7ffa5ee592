"""Batch and streaming analytics for an online-course platform, written on PySpark.

The library scores courses by how much of them their viewers watch, finds the keywords
of subtitle text, and reports exam results as grouped tables and pivots. Everything is a
function from DataFrames to DataFrames built from Spark's own expressions, so Catalyst
plans, prunes and pushes down the work and it scales with the cluster.

Packages:

* ``coursemetrics.functions`` -- column expressions: tokenizer, score and id parsers,
  points tiers, UTC calendar helpers.
* ``coursemetrics.operators`` -- DataFrame operators grouped by domain.
* ``coursemetrics.sources`` -- readers for text, CSV and positional files, and writers.
* ``coursemetrics.plans`` -- the jobs, each reading named tables from a folder.
* ``coursemetrics.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
