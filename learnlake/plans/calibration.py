"""Question difficulty and learner ability, estimated together from right and wrong answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.session import remove_own_folder, scratch_path


def question_calibration(answers: DataFrame, tolerance: float = 1e-9, max_rounds: int = 500) -> DataFrame:
    """Difficulty of every question: the chance that a learner of ability 0 answers wrongly.

    A learner of ability a answers a question of difficulty b rightly with
    probability ``1 / (1 + exp(b - a))``.  Abilities and difficulties are those
    that make the answers likeliest, with half the sum of their squares as a
    penalty; there is one such set.  Each round takes a Newton step for all
    learners, then for all questions, and moves both by the common amount that
    the penalty likes best.  Rounds go on until no value moves by more than
    ``tolerance``.

    ``answers`` has userid, questionid and question_answer; only 0 and 1 count
    as answers, and id 0 stands for an absent one.  Repeated rows count each.
    """
    spark = answers.sparkSession
    valid = answers.where(F.col("question_answer").isin(0, 1) & (F.col("userid") != 0) & (F.col("questionid") != 0))
    folder = scratch_path(spark, "calibration")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    pairs = stored(valid.groupBy("userid", "questionid").agg(F.count("*").alias("n"), F.sum("question_answer").alias("right")), "answers")

    def step(learners: DataFrame, questions: DataFrame, key: str, value: str, sign: int) -> DataFrame:
        """One Newton step for the ``value`` of every ``key``; it never goes further than 2."""
        p = 1 / (1 + F.exp(F.col("difficulty") - F.col("ability")))
        sums = pairs.join(learners.select("userid", "ability"), "userid").join(questions.select("questionid", "difficulty"), "questionid").groupBy(key).agg(
            F.first(value).alias("old"), F.sum((F.col("right") - F.col("n") * p) * sign).alias("pull"), F.sum(F.col("n") * p * (1 - p)).alias("weight"))
        move = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), (F.col("pull") - F.col("old")) / (F.col("weight") + 1)))
        return sums.select(key, (F.col("old") + move).alias(value), F.abs(move).alias("move"))

    learners = pairs.select("userid").distinct().withColumn("ability", F.lit(0.0))
    questions = pairs.groupBy("questionid").agg(F.sum("n").alias("answers"), F.sum("right").alias("rightcount"))
    counts = questions
    questions = questions.select("questionid", F.lit(0.0).alias("difficulty"))
    for number in range(max_rounds):
        learners = stored(step(learners, questions, "userid", "ability", 1), f"learners-{number}")
        questions = stored(step(learners, questions, "questionid", "difficulty", -1), f"questions-{number}")
        total = learners.select("move", F.col("ability").alias("v")).union(questions.select("move", F.col("difficulty").alias("v"))).agg(
            F.max("move").alias("move"), F.avg("v").alias("mean")).first()
        shift = F.lit(total["mean"] or 0.0)
        learners = learners.withColumn("ability", F.col("ability") - shift)
        questions = questions.withColumn("difficulty", F.col("difficulty") - shift)
        if number:
            for name in ("learners", "questions"):
                remove_own_folder(spark, f"{folder}/{name}-{number - 1}")
        if (total["move"] or 0.0) <= tolerance:
            break
    else:
        raise RuntimeError(f"difficulties still move by {total['move']} after {max_rounds} rounds")
    return counts.join(questions, "questionid").select("questionid", "answers", "rightcount", (1 / (1 + F.exp(-F.col("difficulty")))).alias("difficulty"))
