"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent, scaled to sum to one.
Exponent 1 keeps the corpus as it is, exponent 0 gives all sources equal weight. The exponent
is bisected to the flattest mixture that meets a limit on repetition, or to the steepest one
that meets a target entropy. The weights then set a token budget per source, which is filled by
whole passes over the source and, last, by as many of its hashed blocks as fit.

Only DataFrame operations are used. Tables of sources and blocks stay in Spark; the caller's
process sees single totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coursemetrics.llm.stored import stored

#: Hashed blocks per source. A source's budget is met to within about one block.
BLOCKS = 1024
_STEPS = 24


def word_tokens(text_col: str) -> Column:
    """Tokens as words: runs of characters other than spaces and tabs to carriage returns."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(shuffle: Column, id_col: str, text_col: str) -> Column:
    """A document's place, from 0 to 1, in one of its source's hashed orders."""
    return F.pmod(F.xxhash64(id_col, F.length(text_col), shuffle), F.lit(1 << 30)) / float(1 << 30)


def _exponent(sources: DataFrame, max_repetition: float, target_entropy: float | None) -> float:
    """The exponent to within 2^-24, by one aggregate over the sources a step."""
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        middle = (low + high) / 2
        raised = F.pow("share", F.lit(middle))
        if target_entropy is None:
            measure, limit = F.max(raised / F.col("share")) / F.min(raised / F.col("share")), max_repetition
        else:
            measure = F.log(F.sum(raised)) - F.sum(raised * F.log(raised)) / F.sum(raised)
            limit = target_entropy
        value = sources.agg(measure).first()[0]
        low, high = (middle, high) if value is not None and value > limit else (low, middle)
    return high if target_entropy is None else low


def mixture_plan(docs: DataFrame, max_repetition: float = 1.5, target_entropy: float | None = None,
                 budget: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source") -> DataFrame:
    """Per source: ``source, tokens, weight, passes, extra_blocks``.

    ``max_repetition`` limits how much more often than the least repeated source any source is
    used; ``target_entropy`` (in nats) takes its place when given. ``budget`` is in tokens; by
    default it is the least one at which every source is used whole. Sources without a word
    have no weight and are not planned; an empty table gives an empty plan.
    """
    block = F.floor(_place(F.lit(0), id_col, text_col) * BLOCKS).alias("block")
    blocks = stored(docs.groupBy(F.col(source_col).alias("source"), block)
                    .agg(F.sum(word_tokens(text_col)).alias("tokens")), "source-blocks")
    total = blocks.agg(F.sum("tokens")).first()[0] or 1
    sources = stored(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
                     .withColumn("share", F.col("tokens") / F.lit(total)), "sources")
    raised = F.pow("share", F.lit(_exponent(sources, max_repetition, target_entropy)))
    scale, least = sources.agg(F.sum(raised), F.max(F.col("tokens") / raised) * F.sum(raised)).first()
    times = F.lit(budget or least or 0.0) * F.col("weight") / F.col("tokens") + 1e-9
    planned = (sources.withColumn("weight", raised / F.lit(scale or 1.0))
               .select("source", "tokens", "weight", times.alias("times")))
    # Blocks of the last pass, in their hashed order, until the rest of the budget is filled.
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
    order = blocks.select(F.col("source").alias("of"), "block", (upto - F.col("tokens") / 2).alias("middle"))
    fits = F.col("middle") <= (F.col("times") - F.floor("times")) * F.col("tokens")
    return stored(
        planned.join(order, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", "tokens", "weight", F.floor("times").cast("int").alias("passes"))
        .agg(F.coalesce(F.max(F.when(fits, F.col("block") + 1)), F.lit(0)).alias("extra_blocks")), "mixture")


def mix_sources(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The documents as the mixture uses them, one row per use.

    Adds (or replaces) ``mix_pass``, counted from 0 within a source, the source's
    ``mix_weight`` and ``mix_position`` from 0 to 1. Sorted by position, every stretch of the
    output holds the sources in about their weights, and each pass has an order of its own.
    NULL is a source like others; repeated rows are used alike.
    """
    named = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in ("source", "weight", "passes", "extra_blocks")])
    extra = F.floor(_place(F.lit(0), id_col, text_col) * BLOCKS) < F.col("_mix_extra_blocks")
    last = F.col("_mix_passes") - 1 + extra.cast("int")
    span = F.col("_mix_passes") + F.col("_mix_extra_blocks") / BLOCKS
    place = _place(F.col("mix_pass") - F.col("_mix_passes"), id_col, text_col)
    return (docs.join(named, F.col(source_col).eqNullSafe(F.col("_mix_source"))).where(last >= 0)
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("mix_weight", F.col("_mix_weight"))
            .withColumn("mix_position", (F.col("mix_pass") + place) / span)
            .drop(*named.columns))
