"""How hard each exam was, allowing for how able the students who sat it were.

Every score is taken as the student's ability plus the exam's level, and both are fitted by least
squares. Given the levels, the best ability of a student is their mean distance from them, so only the
levels are unknown. Exams pull on each other as far as they share students; these ties are counted once
over all results. What remains are rounds of conjugate gradients over the ties, whose number depends on
the exams and not on the students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.exams import exam_results_clean
from coursemetrics.operators.pairs import block_gram
from coursemetrics.session import stored


def _ties(sat: DataFrame) -> DataFrame:
    """(exam, other, tie): the sum over students of rows in one exam times rows in the other, over all
    rows of the student; an exam is tied to itself too."""
    rows = sat.groupBy("student_id").agg(F.sum("n").alias("rows"))
    weighted = sat.join(rows, "student_id").select(
        "student_id", "exam", (F.col("n") / F.sqrt("rows")).alias("weight"))
    own = weighted.groupBy("exam").agg(F.sum(F.col("weight") * F.col("weight")).alias("tie"))
    pairs = block_gram(weighted, "student_id", "exam", "weight")
    return pairs.select(F.col("item_a").alias("exam"), F.col("item_b").alias("other"), F.col("dot").alias("tie")) \
        .union(pairs.select("item_b", "item_a", "dot")).union(own.select("exam", "exam", "tie"))


def exam_difficulty(exams: DataFrame, precision: float = 1e-10) -> DataFrame:
    """(subject, year, students, avg_score, adjusted_score) per subject and year of the valid exam rows.

    ``adjusted_score`` is what a student of average ability would get. Exams that no student links can't
    be compared: within each linked group the mean ability over all rows is 0. Rounds end once no
    exam's level would move by more than about ``precision``.
    """
    clean, _ = exam_results_clean(exams)
    sat = stored(clean.groupBy("student_id", F.struct("subject", "year").alias("exam")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("marks")), "exams-sat")
    means = stored(sat.groupBy("exam").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("students"),
        (F.sum("marks") / F.sum("n")).alias("avg_score")), "exam-means")
    ties = stored(_ties(sat), "exam-ties")

    # Start from the plain means. Every later step keeps the mean level over the rows of a linked group.
    ability = sat.join(means, "exam").groupBy("student_id").agg(
        (F.sum(F.col("marks") - F.col("n") * F.col("avg_score")) / F.sum("n")).alias("ability"))
    pull = sat.join(ability, "student_id").groupBy("exam").agg((-F.sum(F.col("n") * F.col("ability"))).alias("pull"))
    levels = stored(means.join(pull, "exam").select(
        "exam", "rows", F.col("avg_score").alias("level"), "pull", (F.col("pull") / F.col("rows")).alias("step")),
        "exam-levels")
    unrest = F.sum(F.col("pull") * F.col("pull") / F.col("rows"))
    total, left = levels.agg(F.sum("rows"), unrest).first()
    while total and left > precision ** 2 * total:
        flow = ties.join(levels.select(F.col("exam").alias("other"), "step"), "other") \
            .groupBy("exam").agg(F.sum(F.col("tie") * F.col("step")).alias("flow"))
        levels = levels.join(flow, "exam").withColumn("bend", F.col("rows") * F.col("step") - F.col("flow")).checkpoint()
        bend = levels.agg(F.sum(F.col("step") * F.col("bend"))).first()[0]
        if bend <= 0:  # only rounding errors are left
            break
        far = left / bend
        levels = levels.select("exam", "rows", (F.col("level") + far * F.col("step")).alias("level"),
                               (F.col("pull") - far * F.col("bend")).alias("pull"), "step")
        before, left = left, levels.agg(unrest).first()[0]
        levels = levels.withColumn("step", F.col("pull") / F.col("rows") + left / before * F.col("step"))
    return means.join(levels.select("exam", "level"), "exam").select(
        "exam.subject", "exam.year", "students", "avg_score", F.col("level").alias("adjusted_score"))
