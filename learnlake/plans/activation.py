"""How many newly registered learners start learning within a day.

Registrations, quiz answers and video plays arrive in any order, and a late
record can move a learner's registration to an earlier time.  A learner's
state is therefore its earliest registration and the times of learning that a
registration could still make count: those less than a day after it, or all
of them while it is unknown.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlake.functions import is_integer_text
from learnlake.plans.metrics import _ANSWERS_SQL, _PLAYS_SQL
from learnlake.sources import topics
from learnlake.sources.keyed import NEW, KeyedTable

RESULT = ["day", "platform"]


def _day_after_registration() -> Column:
    return F.col("registered.at") + F.expr("interval 24 hours")


def learner_events(records: DataFrame) -> DataFrame:
    """Registrations as (uid, registered struct of time and platform) and learning as (uid, times)."""
    created = F.try_to_timestamp("createtime", F.lit(topics.TIME_FORMAT)).cast("timestamp_ntz")
    regs = (topics.parse_registrations(records).where(F.coalesce(is_integer_text(F.col("uid")), F.lit(False)) & created.isNotNull())
            .select(F.col("uid").try_cast("bigint").alias("uid"), F.struct(created.alias("at"), "platform").alias("registered")))
    answers = topics.parse_answers(records).select(F.col("userid").alias("uid"), F.array("createtime").alias("times"))
    plays = topics.parse_plays(records).select("uid", F.array(F.timestamp_millis("ts").cast("timestamp_ntz")).alias("times"))
    return regs.unionByName(answers.unionByName(plays), allowMissingColumns=True)


def learner_states(events: DataFrame) -> DataFrame:
    """One row per learner from events or earlier states: (uid, registered, times, active)."""
    # Equal times are dropped before learners meet; a busy one is small by then.
    times = events.select("uid", F.explode("times").alias("at")).groupBy("uid").agg(F.collect_set("at").alias("times"))
    known = events.groupBy("uid").agg(F.min("registered").alias("registered")).join(times, "uid", "left")
    near = F.filter(F.coalesce("times", F.array().cast("array<timestamp_ntz>")),
                    lambda t: F.col("registered").isNull() | (t < _day_after_registration()))
    active = F.exists("times", lambda t: t >= F.col("registered.at"))
    return known.withColumn("times", near).withColumn("active", F.coalesce(active, F.lit(False)))


def _totals(states: DataFrame, sign: int = 1) -> DataFrame:
    """Learners and active ones per registration day and platform."""
    return (states.where(F.col("registered").isNotNull())
            .groupBy(F.to_date("registered.at").alias("day"), F.col("registered.platform").alias("platform"))
            .agg((F.count("*") * sign).alias("learners"), (F.count_if("active") * sign).alias("active")))


def _with_rate(totals: DataFrame) -> DataFrame:
    return totals.where("learners > 0").select(*RESULT, "learners", "active", (F.col("active") / F.col("learners")).alias("rate"))


def learner_activation(records: DataFrame) -> DataFrame:
    """Learners, those active within 24 hours, and their share, per day and platform of registration.

    A learner registers with its earliest registration record, and of several
    at that time with the first platform in alphabetical order.  It is active
    when a quiz answer or a video play lies at or less than 24 hours after it.
    """
    events = learner_events(records)
    regs = events.where("registered is not null").groupBy("uid").agg(F.min("registered").alias("registered"))
    learned = events.where("times is not null").select("uid", F.col("times")[0].alias("at")).distinct()
    active = (learned.join(regs, "uid").where((F.col("at") >= F.col("registered.at")) & (F.col("at") < _day_after_registration()))
              .select("uid", F.lit(True).alias("active")).distinct())
    return _with_rate(_totals(regs.join(active, "uid", "left").withColumn("active", F.coalesce("active", F.lit(False)))))


def activation_step(states_out: str, results_out: str, checkpoint: str):
    """``foreachBatch`` step that keeps learners' states and, from what changed in them, the result table.

    Results are written before states.  After a stop in between, the repeated
    batch skips the results and writes the states alone.
    """
    states = KeyedTable(states_out, ["uid"], writer=checkpoint)
    results = KeyedTable(results_out, RESULT, buckets=1, writer=checkpoint)

    def add(both: DataFrame) -> DataFrame:
        return _with_rate(both.groupBy(*RESULT).agg(F.sum("learners").alias("learners"), F.sum("active").alias("active")))

    def run(batch: DataFrame, batch_id: int) -> None:
        events = learner_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = states.stored_beside(events)
            change = _totals(learner_states(events))
            if stored is not None:
                old = stored.join(events.select("uid").distinct(), "uid", "left_semi")
                change = _totals(learner_states(events.unionByName(old.drop("active")))).unionByName(_totals(old, -1))
            results.write(change.groupBy(*RESULT).agg(F.sum("learners").alias("learners"), F.sum("active").alias("active")), batch_id, combine=add)
            states.write(events, batch_id, combine=lambda both: learner_states(both.drop(NEW, "active")))
        finally:
            events.unpersist()
    return run


def run_learner_activation(records: DataFrame, states_out: str, results_out: str, checkpoint: str, trigger: Mapping) -> StreamingQuery:
    """Keep the activation table at ``results_out`` current from the three topics."""
    return (records.writeStream.queryName("learner_activation").option("checkpointLocation", checkpoint).trigger(**dict(trigger))
            .foreachBatch(activation_step(states_out, results_out, checkpoint)).start())


LEARNER_ACTIVATION_SQL = f"""WITH {_ANSWERS_SQL}, {_PLAYS_SQL},
regs AS (
  SELECT CAST(f[1] AS BIGINT) AS uid, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS moment,
    CASE f[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS platform
  FROM (SELECT string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f FROM topic_records WHERE topic = 'register')
  WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
firsts AS (SELECT uid, min(moment) AS moment, arg_min(platform, (moment, platform)) AS platform FROM regs GROUP BY uid),
learned AS (SELECT userid AS uid, createtime AS moment FROM answers UNION SELECT uid, make_timestamp(ts * 1000) FROM plays),
marked AS (SELECT f.*, EXISTS (SELECT 1 FROM learned l WHERE l.uid = f.uid AND l.moment >= f.moment AND l.moment < f.moment + INTERVAL 24 HOUR) AS active FROM firsts f)
SELECT CAST(moment AS DATE) AS day, platform, count(*) AS learners, count(*) FILTER (active) AS active,
  count(*) FILTER (active) / count(*) AS rate
FROM marked GROUP BY 1, 2
"""
