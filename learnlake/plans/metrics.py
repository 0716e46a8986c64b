"""Learning and traffic metrics over the message-queue records.

Each metric is one transformation of parsed records.  The batch form over
stored records is the result of record; the streaming runners in
``learnlake.streaming`` apply the same transformation to a live stream and
converge to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.functions import floor_div, ipv4_to_long, percent_label
from learnlake.operators.intervals import merge_intervals, new_coverage
from learnlake.operators.joins import join_ip_range

# --------------------------------------------------------------------------
# Registrations
# --------------------------------------------------------------------------


def registrations_sliding(regs: DataFrame, size: str = "60 seconds", slide: str = "6 seconds",
                          time_col: str = "ts") -> DataFrame:
    """Registrations per platform in every window [start, start + size), start a multiple of ``slide``."""
    w = F.window(F.col(time_col), size, slide)
    return (regs.groupBy(w.alias("w"), "platform").agg(F.count(F.lit(1)).alias("registrations"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "platform",
                    "registrations"))


def registrations_total(regs: DataFrame) -> DataFrame:
    """Registrations per platform since the stream began."""
    return regs.groupBy("platform").agg(F.count(F.lit(1)).alias("registrations"))


# --------------------------------------------------------------------------
# Quiz answers
# --------------------------------------------------------------------------

KEY = ["userid", "courseid", "pointid"]


def _question_sets(answers: DataFrame) -> DataFrame:
    return answers.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.collect_set("questionid").alias("questions"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.min("createtime").alias("createtime"))


def question_history_from_sets(sets: DataFrame) -> DataFrame:
    ids = F.array_join(F.transform(F.array_sort("questions"), lambda x: x.cast("string")), ",")
    return sets.select(*KEY, ids.alias("questionids"), "createtime",
                       F.localtimestamp().alias("updatetime"))


def question_history(answers: DataFrame) -> DataFrame:
    """Per (user, course, point): distinct question ids in ascending order, comma-joined, and the earliest time."""
    return question_history_from_sets(_question_sets(answers))


def mastery_from_sets(sets: DataFrame, questions: int = 30, keep: Sequence[str] = ()) -> DataFrame:
    qz_count = F.size("questions").cast("bigint")
    correct = F.col("qz_istrue").cast("double") / F.col("qz_sum").cast("double")
    mastery = (qz_count.cast("double") / F.lit(float(questions))) * correct
    return sets.select(*KEY, "qz_sum", qz_count.alias("qz_count"), "qz_istrue", correct.alias("correct_rate"),
                       mastery.alias("mastery_rate"), "createtime", F.localtimestamp().alias("updatetime"), *keep)


def knowledge_mastery(answers: DataFrame, questions: int = 30) -> DataFrame:
    """Attempts, distinct questions, correct answers, correct rate and (uncapped) mastery rate per key.

    mastery_rate = distinct questions / ``questions`` x correct rate.
    """
    return mastery_from_sets(_question_sets(answers), questions)


# --------------------------------------------------------------------------
# Page views
# --------------------------------------------------------------------------

def page_view_totals(views: DataFrame) -> DataFrame:
    """Views per (previous, current, next) page; NULL is a value of its own."""
    return views.groupBy("last_page_id", "page_id", "next_page_id").agg(F.count(F.lit(1)).alias("num"))


def page_funnel_from_counts(page_counts: DataFrame, pages: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Funnel over per-page view counts (``page_id``, ``num``)."""
    spark = page_counts.sparkSession
    steps = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "step int, page_id bigint")
    counts = (steps.join(page_counts.where(F.col("page_id").isin(list(pages))), "page_id", "left")
              .select("step", "page_id", F.coalesce("num", F.lit(0)).cast("bigint").alias("num")))
    prev = F.lag("num").over(Window.orderBy("step"))
    rate = F.when(F.col("step") == 0, F.lit("100%")).otherwise(percent_label(F.col("num"), prev))
    return counts.select("page_id", "num", rate.alias("jump_rate"))


def page_funnel(views: DataFrame, pages: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Views of each step page and the whole-percent ratio to the step before (half to even).

    The first step is ``100%``; a step after one with no views is ``0%``.
    Views are not tied to sessions, so a ratio can exceed 100%.
    """
    counts = (views.where(F.col("page_id").isin(list(pages)))
              .groupBy("page_id").agg(F.count(F.lit(1)).alias("num")))
    return page_funnel_from_counts(counts, pages)


def page_view_provinces(views: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each view with the province of its IPv4 address (NULL when none or not an address)."""
    located = join_ip_range(views, ipv4_to_long("ip"), blocks, carry=["province"])
    return located.select("kafka_partition", "kafka_offset", F.col("uid").cast("string").alias("uid"),
                          "page_id", "ip", "province")


def province_totals(views: DataFrame, blocks: DataFrame) -> DataFrame:
    """Views per province, NULL included."""
    located = join_ip_range(views.select("ip"), ipv4_to_long("ip"), blocks, carry=["province"])
    return located.groupBy("province").agg(F.count(F.lit(1)).alias("num"))


def top_provinces(totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` provinces with the most views (ties by name)."""
    return (totals.where(F.col("province").isNotNull())
            .orderBy(F.col("num").desc(), F.col("province").asc()).limit(k))


# --------------------------------------------------------------------------
# Video plays
# --------------------------------------------------------------------------

PLAY_KEY = ["uid", "cwareid", "videoid"]


def video_watch_time(plays: DataFrame) -> DataFrame:
    """Per (user, courseware, video): total, effective and newly completed watch time.

    Plays are ordered by (ps, pe, ts, te); a play's new time is the part of
    [ps, pe] beyond the furthest end of earlier plays.  Effective time
    scales a play's wall time by the share of it that was new, truncated.
    """
    with_new = new_coverage(plays, PLAY_KEY, "ps", "pe", tiebreak=["ts", "te"], out="new")
    length = F.col("pe") - F.col("ps")
    num = F.col("wall") * F.col("new")
    effect = F.when(length == 0, F.lit(0).cast("bigint")).otherwise(
        F.when(num >= 0, floor_div(num, length)).otherwise(-floor_div(-num, length)))
    return (with_new.groupBy(*PLAY_KEY)
            .agg(F.sum("wall").alias("totaltime"), F.sum(effect).alias("effecttime"),
                 F.sum("new").alias("completetime")))


def watched_intervals(plays: DataFrame) -> DataFrame:
    """Per (user, courseware, video): merged watched intervals as ``start-end`` joined by commas."""
    merged = merge_intervals(plays, PLAY_KEY, "ps", "pe")
    spans = (merged.groupBy(*PLAY_KEY)
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    text = F.array_join(F.transform("spans", lambda s: F.concat(s["start"].cast("string"), F.lit("-"),
                                                                s["end"].cast("string"))), ",")
    return spans.select(*PLAY_KEY, text.alias("play_interval"))


WATCH_DIMENSIONS = ("chapterid", "cwareid", "edutypeid", "sourcetype", "subjectid")


def watch_time_by_dimension(plays: DataFrame) -> DataFrame:
    """Total wall time per (dimension, value) for chapter, courseware, tutoring type, platform and subject."""
    stacked = plays.select("wall", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in WATCH_DIMENSIONS
    ])).alias("d"))
    return (stacked.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(F.sum("wall").alias("totaltime")))


# --------------------------------------------------------------------------
# Raw records
# --------------------------------------------------------------------------

def error_lines(records: DataFrame) -> DataFrame:
    """Records whose whole value is exactly ``error``."""
    return records.where(F.col("value") == "error").select("topic", "kafka_partition", "kafka_offset", "value")


def word_count_by_slice(records: DataFrame, slice_: str = "3 seconds", time_col: str = "ts") -> DataFrame:
    """Word counts per time slice [start, start + slice); words split on single spaces, case kept."""
    words = (records.select(F.window(F.col(time_col), slice_).start.alias("window_start"),
                            F.explode(F.split("value", " ", -1)).alias("word"))
             .where(F.col("word") != ""))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def publish_frame(df: DataFrame, topic: str, columns: Sequence[str] | None = None, fmt: str = "json") -> DataFrame:
    """Rows as unkeyed messages: ``value`` is the row as JSON or tab-joined text."""
    cols = list(columns or df.columns)
    value = (F.to_json(F.struct(*cols)) if fmt == "json"
             else F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]))
    return df.select(F.lit(topic).alias("topic"), value.alias("value"))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL over the stored records
# --------------------------------------------------------------------------

_INT = "coalesce(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL, false)"

_REGS_SQL = """regs AS (
  SELECT ts, CASE f[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS platform FROM (
    SELECT ts, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f FROM topic_records
    WHERE topic = 'register') WHERE len(f) = 3
)"""

REGISTRATIONS_SLIDING_SQL = f"""WITH {_REGS_SQL},
starts AS (SELECT platform, (epoch_us(ts) // 6000000) * 6000000 - k * 6000000 AS s FROM regs, range(10) t(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, platform,
  count(*) AS registrations FROM starts GROUP BY s, platform
"""

REGISTRATIONS_TOTAL_SQL = f"WITH {_REGS_SQL}\nSELECT platform, count(*) AS registrations FROM regs GROUP BY platform"

_ANSWERS_SQL = f"""answers AS (
  SELECT CAST(f[1] AS BIGINT) AS userid, CAST(f[2] AS BIGINT) AS courseid, CAST(f[3] AS BIGINT) AS pointid,
    CAST(f[4] AS BIGINT) AS questionid, f[5] AS istrue, try_strptime(f[6], '%Y-%m-%d %H:%M:%S') AS createtime
  FROM (SELECT string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f FROM topic_records
        WHERE topic = 'qz_log')
  WHERE len(f) = 6 AND {_INT.format(x='f[1]')} AND {_INT.format(x='f[2]')} AND {_INT.format(x='f[3]')}
    AND {_INT.format(x='f[4]')} AND try_strptime(f[6], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

QUESTION_HISTORY_SQL = f"""WITH {_ANSWERS_SQL}
SELECT userid, courseid, pointid, array_to_string(list_sort(list(DISTINCT questionid)), ',') AS questionids,
  min(createtime) AS createtime, CAST(current_localtimestamp() AS TIMESTAMP) AS updatetime
FROM answers GROUP BY userid, courseid, pointid
"""

KNOWLEDGE_MASTERY_SQL = f"""WITH {_ANSWERS_SQL},
sets AS (
  SELECT userid, courseid, pointid, count(*) AS qz_sum, count(DISTINCT questionid) AS qz_count,
    count(*) FILTER (WHERE istrue = '1') AS qz_istrue, min(createtime) AS createtime
  FROM answers GROUP BY userid, courseid, pointid
)
SELECT userid, courseid, pointid, qz_sum, qz_count, qz_istrue,
  CAST(qz_istrue AS DOUBLE) / CAST(qz_sum AS DOUBLE) AS correct_rate,
  (CAST(qz_count AS DOUBLE) / 30.0) * (CAST(qz_istrue AS DOUBLE) / CAST(qz_sum AS DOUBLE)) AS mastery_rate,
  createtime, CAST(current_localtimestamp() AS TIMESTAMP) AS updatetime
FROM sets
"""

_VIEWS_SQL = f"""views AS (
  SELECT kafka_partition, kafka_offset, json_extract_string(j, '$.uid') AS uid, json_extract_string(j, '$.ip') AS ip,
    CASE WHEN {_INT.format(x="json_extract_string(j, '$.last_page_id')")}
         THEN CAST(json_extract_string(j, '$.last_page_id') AS BIGINT) END AS last_page_id,
    CAST(json_extract_string(j, '$.page_id') AS BIGINT) AS page_id,
    CASE WHEN {_INT.format(x="json_extract_string(j, '$.next_page_id')")}
         THEN CAST(json_extract_string(j, '$.next_page_id') AS BIGINT) END AS next_page_id
  FROM (SELECT kafka_partition, kafka_offset, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j
        FROM (SELECT kafka_partition, kafka_offset, CASE WHEN json_valid(value) THEN value END AS v
              FROM topic_records WHERE topic = 'page_view'))
  WHERE j IS NOT NULL AND {_INT.format(x="json_extract_string(j, '$.page_id')")}
)"""

PAGE_VIEW_TOTALS_SQL = f"""WITH {_VIEWS_SQL}
SELECT last_page_id, page_id, next_page_id, count(*) AS num FROM views GROUP BY ALL
"""

PAGE_FUNNEL_SQL = f"""WITH {_VIEWS_SQL},
steps AS (SELECT CAST(page_id AS BIGINT) AS page_id, step FROM (VALUES (1, 0), (2, 1), (3, 2)) t(page_id, step)),
counts AS (SELECT s.step, s.page_id, CAST(count(v.page_id) AS BIGINT) AS num
           FROM steps s LEFT JOIN views v ON v.page_id = s.page_id GROUP BY s.step, s.page_id),
lagged AS (SELECT *, lag(num) OVER (ORDER BY step) AS prev FROM counts)
SELECT page_id, num,
  CASE WHEN step = 0 THEN '100%' WHEN prev = 0 THEN '0%'
       ELSE CAST(CASE WHEN 2 * ((num * 100) % prev) > prev THEN (num * 100) // prev + 1
                      WHEN 2 * ((num * 100) % prev) = prev AND ((num * 100) // prev) % 2 = 1
                        THEN (num * 100) // prev + 1
                      ELSE (num * 100) // prev END AS VARCHAR) || '%' END AS jump_rate
FROM lagged
"""

_LOCATED_SQL = f"""{_VIEWS_SQL},
addr AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
      AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
    THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS a
  FROM views
),
located AS (SELECT addr.*, b.province FROM addr LEFT JOIN ip_blocks b ON addr.a BETWEEN b.ip_start AND b.ip_end)"""

PAGE_VIEW_PROVINCES_SQL = f"""WITH {_LOCATED_SQL}
SELECT kafka_partition, kafka_offset, uid, page_id, ip, province FROM located
"""

PROVINCE_TOTALS_SQL = f"WITH {_LOCATED_SQL}\nSELECT province, count(*) AS num FROM located GROUP BY province"

TOP_PROVINCES_SQL = f"""WITH {_LOCATED_SQL}
SELECT province, count(*) AS num FROM located WHERE province IS NOT NULL GROUP BY province
ORDER BY num DESC, province LIMIT 3
"""

_PLAY_FIELDS = ("uid", "cwareid", "videoid", "chapterid", "edutypeid", "subjectid", "speed", "ts", "te", "ps", "pe")
_PLAYS_SQL = ("plays AS (\n  SELECT " + ", ".join(
    f"CAST(json_extract_string(j, '$.{k}') AS BIGINT) AS {k}" for k in _PLAY_FIELDS)
    + ", json_extract_string(j, '$.sourceType') AS sourcetype\n"
    "  FROM (SELECT CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM (\n"
    "    SELECT CASE WHEN json_valid(value) THEN value END AS v FROM topic_records WHERE topic = 'course_learn'))\n"
    "  WHERE j IS NOT NULL AND " + " AND ".join(_INT.format(x=f"json_extract_string(j, '$.{k}')")
                                               for k in _PLAY_FIELDS)
    + "\n    AND CAST(json_extract_string(j, '$.ps') AS BIGINT) <= CAST(json_extract_string(j, '$.pe') AS BIGINT)\n),"
    "\nwalls AS (SELECT *, (te - ts) // 1000 AS wall FROM plays)")

VIDEO_WATCH_TIME_SQL = f"""WITH {_PLAYS_SQL},
reach AS (
  SELECT *, max(pe) OVER (PARTITION BY uid, cwareid, videoid ORDER BY ps, pe, ts, te
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM walls
),
news AS (SELECT *, CASE WHEN m IS NULL THEN pe - ps ELSE greatest(0, pe - greatest(ps, m)) END AS new FROM reach)
SELECT uid, cwareid, videoid, CAST(sum(wall) AS BIGINT) AS totaltime,
  CAST(sum(CASE WHEN pe = ps THEN 0 ELSE (wall * new) // (pe - ps) END) AS BIGINT) AS effecttime,
  CAST(sum(new) AS BIGINT) AS completetime
FROM news GROUP BY uid, cwareid, videoid
"""

WATCHED_INTERVALS_SQL = f"""WITH {_PLAYS_SQL},
reach AS (
  SELECT uid, cwareid, videoid, ps, pe,
    max(pe) OVER (PARTITION BY uid, cwareid, videoid ORDER BY ps, pe
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM walls
),
islands AS (
  SELECT *, sum(CASE WHEN m IS NULL OR ps > m THEN 1 ELSE 0 END)
    OVER (PARTITION BY uid, cwareid, videoid ORDER BY ps, pe ROWS UNBOUNDED PRECEDING) AS island FROM reach
),
spans AS (SELECT uid, cwareid, videoid, min(ps) AS s, max(pe) AS e FROM islands GROUP BY uid, cwareid, videoid, island)
SELECT uid, cwareid, videoid, string_agg(CAST(s AS VARCHAR) || '-' || CAST(e AS VARCHAR), ',' ORDER BY s, e)
  AS play_interval FROM spans GROUP BY uid, cwareid, videoid
"""

WATCH_TIME_BY_DIMENSION_SQL = f"""WITH {_PLAYS_SQL}
SELECT 'chapterid' AS dimension, CAST(chapterid AS VARCHAR) AS value, CAST(sum(wall) AS BIGINT) AS totaltime
  FROM walls GROUP BY 2
UNION ALL SELECT 'cwareid', CAST(cwareid AS VARCHAR), CAST(sum(wall) AS BIGINT) FROM walls GROUP BY 2
UNION ALL SELECT 'edutypeid', CAST(edutypeid AS VARCHAR), CAST(sum(wall) AS BIGINT) FROM walls GROUP BY 2
UNION ALL SELECT 'sourcetype', sourcetype, CAST(sum(wall) AS BIGINT) FROM walls GROUP BY 2
UNION ALL SELECT 'subjectid', CAST(subjectid AS VARCHAR), CAST(sum(wall) AS BIGINT) FROM walls GROUP BY 2
"""

TOPIC_LANDING_SQL = "SELECT topic, kafka_partition, kafka_offset, ts, value FROM topic_records"

STREAM_ERROR_LINES_SQL = ("SELECT topic, kafka_partition, kafka_offset, value FROM topic_records "
                          "WHERE value = 'error'")

STREAM_WORD_COUNT_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3000000) * 3000000) AS window_start, word, count(*) AS count FROM (
  SELECT ts, unnest(string_split(value, ' ')) AS word FROM topic_records) WHERE word <> ''
GROUP BY 1, 2
"""
