"""Communities of a weighted graph: groups with more link weight inside than chance would give.

The quality of a grouping (its modularity) is the share of link weight inside groups, minus the sum over
groups of their squared share of all link ends. Starting from single nodes, each round unites groups and
moves nodes between them for as long as that raises the quality.

A step changes the terms of at most two groups, so steps that share no group add up exactly. Each group
takes part only in its own best step, and a step is taken if it is the best one for both of its groups:
many are taken at once, and the quality still rises in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.operators.pairs import course_viewer_entries, shared_viewers
from coursemetrics.session import stored

#: Steps that gain less are not taken.
LEAST_GAIN = 5e-10


def _moves(near: DataFrame, ends: float) -> DataFrame:
    """(node, source, target, gain, taken, larger): which nodes each group should send to each other.

    ``near`` holds (node, degree, source, source_ends, target, target_ends, weight): the weight between a
    node and each group that it has links to, its own included. A target equal to the source means that
    the node goes alone. Nodes that leave for the same group together gain at least the sum of their
    single gains less what their ends weigh on each other there, so the best-gaining ones go up to where
    that bound is highest.
    """
    d, source, target = F.col("degree"), F.col("source_ends"), F.col("target_ends")
    at_home = F.col("source") == F.col("target")
    home = F.max(F.when(at_home, F.col("weight"))).over(Window.partitionBy("node"))
    single = near.withColumn("home", home).withColumn("gain", F.when(
        at_home, 2 * d * (source - d) / ends ** 2 - 2 * F.col("home") / ends).otherwise(
        2 * (F.col("weight") - F.col("home")) / ends - 2 * d * (target - source + d) / ends ** 2)) \
        .where(F.col("gain") > LEAST_GAIN)
    pair = Window.partitionBy("source", "target")
    order = pair.orderBy(F.desc("gain"), "node")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    crowding = 2 * (F.pow(F.sum("degree").over(so_far), 2) - F.sum(d.cast("double") * d).over(so_far)) / ends ** 2
    ranked = single.withColumn("place", F.row_number().over(order)) \
        .withColumn("bound", F.when(at_home & (F.col("place") > 1), F.lit(0.0))
                    .when(F.col("place") == 1, F.col("gain"))
                    .otherwise(F.sum("gain").over(so_far) - crowding))
    best = F.max(F.struct("bound", (-F.col("place")).alias("up_to"))).over(pair)
    return ranked.withColumn("best", best).select(
        "node", "source", "target", F.col("best.bound").alias("gain"),
        (F.col("place") <= -F.col("best.up_to")).alias("taken"), F.greatest(source, target).alias("larger"))


def _unions(near: DataFrame, ends: float) -> DataFrame:
    """(source, target, gain, larger) for every two linked groups that are better off as one."""
    return near.where(F.col("source") > F.col("target")) \
        .groupBy("source", "target", "source_ends", "target_ends").agg(F.sum("weight").alias("weight")) \
        .select("source", "target", F.greatest("source_ends", "target_ends").alias("larger"),
                (2 * F.col("weight") / ends
                 - 2 * F.col("source_ends").cast("double") * F.col("target_ends") / ends ** 2).alias("gain")) \
        .where(F.col("gain") > LEAST_GAIN)


def _chosen(steps: DataFrame) -> DataFrame:
    """The (source, target, whole) steps that are the best one for each group they touch.

    Gains count per link end of the larger group, so that groups grow evenly and many pairs can form at
    once; equal ones are put in an arbitrary fixed order.
    """
    ranked = steps.select(F.struct(
        (F.col("gain") / F.col("larger")).alias("worth"), F.xxhash64("source", "target", "whole").alias("lot"),
        "source", "target", "whole").alias("step"))
    groups = F.array_distinct(F.array("step.source", "step.target"))
    return ranked.select("step", F.explode(groups).alias("group")).groupBy("group").agg(F.max("step").alias("step")) \
        .groupBy("step").agg(F.count("*").alias("n")) \
        .where(F.col("n") == F.when(F.col("step.source") == F.col("step.target"), 1).otherwise(2)) \
        .select("step.source", "step.target", "step.whole")


def _grouped(nodes: DataFrame) -> DataFrame:
    """Name each group by its smallest node and add up its link ends."""
    group = Window.partitionBy("key")
    return nodes.select("node", "degree", "moved", F.min("node").over(group).alias("group"),
                        F.sum("degree").over(group).alias("group_ends"))


def communities(links: DataFrame) -> DataFrame:
    """(node, community) from (a, b, weight) links, one row per pair of different nodes, whole weights above 0.

    A community is named by its smallest node. No move of one node, to another community or to one of its
    own, and no union of two communities would raise the quality of the result by 1e-9. Each round reads
    the links once and stores one row per node and group that it has links to.
    """
    both = stored(links.select(F.col("a").alias("node"), F.col("b").alias("other"),
                               F.col("weight").cast("long").alias("weight")), "links-one-way")
    # Each node gets an empty link to itself: also nodes without links into their own group can leave it.
    themselves = both.select(F.explode(F.array("node", "other")).alias("node")).distinct() \
        .select("node", "node", F.lit(0).cast("long"))
    both = stored(both.union(both.select("other", "node", "weight")).union(themselves), "links")
    nodes = both.groupBy("node").agg(F.sum("weight").alias("degree"))
    ends = float(nodes.agg(F.sum("degree")).first()[0] or 0)
    state = stored(_grouped(nodes.select("*", F.lit(True).alias("moved"), F.col("node").alias("key"))), "groups")
    while not state.where("moved").isEmpty():
        there = state.select(F.col("node").alias("other"), F.col("group").alias("target"),
                             F.col("group_ends").alias("target_ends"))
        near = stored(both.join(there, "other").groupBy("node", "target", "target_ends").agg(F.sum("weight").alias("weight")) \
            .join(state.select("node", "degree", F.col("group").alias("source"),
                               F.col("group_ends").alias("source_ends")), "node"), "links-to-groups")
        moves = _moves(near, ends)
        steps = moves.where("taken").select("source", "target", "larger", "gain", F.lit(False).alias("whole")) \
            .distinct().unionByName(_unions(near, ends).withColumn("whole", F.lit(True)))
        chosen = _chosen(steps)
        sent = moves.where("taken").join(chosen.where("not whole"), ["source", "target"]) \
            .select("node", F.col("target").alias("to"), (F.col("source") == F.col("target")).alias("alone"))
        united = chosen.where("whole").select(F.col("source").alias("group"), F.col("target").alias("with"))
        to = F.coalesce("to", "with", "group")
        state = stored(_grouped(state.join(sent, "node", "left").join(united, "group", "left").select(
            "node", "degree", (F.col("to").isNotNull() | F.col("with").isNotNull()).alias("moved"),
            F.struct(to.alias("group"), F.coalesce("alone", F.lit(False)).alias("alone")).alias("key"))), "groups")
    return state.select("node", F.col("group").alias("community"))


def course_communities(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, community_id) for every course with a viewer; links weigh as many viewers as both share.

    A course that shares no viewers is a community of its own.
    """
    viewed = stored(course_viewer_entries(views, chapters), "course-viewers")
    found = communities(shared_viewers(viewed).toDF("a", "b", "weight")).toDF("course_id", "community_id")
    return viewed.select("course_id").distinct().join(found, "course_id", "left") \
        .select("course_id", F.coalesce("community_id", "course_id").alias("community_id"))
