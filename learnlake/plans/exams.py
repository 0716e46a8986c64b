"""Exam warehouse: daily dimensions, the wide answer detail and score reports.

Dimensions are daily snapshots joined on their key and site; they follow the
size of the course catalogue, not the volume of answers.  The wide detail
row set is each answer repeated once per combination of matching dimension
rows (a chapter has several points, a point several question links, a
course several subjects), which multiplies the answer volume.

The reports therefore never build that product for aggregates: every
dimension is reduced to a *multiplicity* per key, the answers are joined to
those small tables (broadcast behind a row-count check, so the answers are
never shuffled for the lookups), and counts, sums and means are weighted by
the product of multiplicities.  The result equals aggregating the materialised detail,
at the cost of one pass over the answers.  Only the top/bottom scorer
reports, whose output is one row per detail row, expand the answers they
keep - after filtering them to the best scores.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions import band_values, div_half_up, ratio_decimal
from learnlake.operators.joins import broadcast_all_if_small
from learnlake.operators.ranking import top_distinct_values
from learnlake.sources import feeds as fd

SCORE_EDGES = (0, 20, 40, 60, 80, 100)
REPORTS = ("paper_averages", "paper_score_range", "paper_top_scorers", "paper_bottom_scorers",
           "paper_score_bands", "paper_pass_rate", "question_error_rate")


class ExamFeeds(Mapping):
    """Accepted rows of the sixteen exam dimension feeds and the answer feed, by feed name.

    Each feed's plan is built on first use, so a job pays only for the feeds it reads.
    """

    def __init__(self, dim_feed: DataFrame, answer_feed: DataFrame):
        self._tables = {"dim_feed": dim_feed, "answer_feed": answer_feed}
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            spec = fd.ALL_FEEDS[name]
            self._built[name] = fd.ingest(self._tables[spec.table], spec)
        return self._built[name]

    def __iter__(self):
        return iter(spec.name for spec in fd.EXAM_FEEDS)

    def __len__(self) -> int:
        return len(fd.EXAM_FEEDS)


def ingest_exam_feeds(dim_feed: DataFrame, answer_feed: DataFrame) -> ExamFeeds:
    """Accepted rows of the exam feeds, built lazily by feed name."""
    return ExamFeeds(dim_feed, answer_feed)


def _day(df: DataFrame, dt: str) -> DataFrame:
    return df.where(F.col("dt") == dt)


def _pick(df: DataFrame, mapping: Mapping[str, str] | list[str]) -> list:
    if isinstance(mapping, list):
        return [F.col(c) for c in mapping]
    return [F.col(src).alias(dst) for dst, src in mapping.items()]


def chapter_dim(t: Mapping[str, DataFrame], dt: str) -> DataFrame:
    """Chapters with their chapter list, knowledge points and the points' question links."""
    chapter = _day(t["chapter"], dt).select(
        "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status",
        F.col("creator").alias("chapter_creator"), F.col("createtime").alias("chapter_createtime"),
        F.col("courseid").alias("chapter_courseid"), "chapternum", "outchapterid", "dt", "dn")
    clist = _day(t["chapter_list"], dt).select("chapterlistid", "dn", "chapterallnum", "chapterlistname")
    point = _day(t["point"], dt).select(
        "chapterid", "dn", "pointid", "pointname", "pointyear", "chapter", "excisenum", "pointlistid",
        "pointdescribe", "pointlevel", "typelist", F.col("score").alias("point_score"), "thought", "remid",
        "pointnamelist", "typelistids", "pointlist")
    link = _day(t["point_question"], dt).select("pointid", "dn", "questionid", "questype")
    joined = (chapter.join(clist, ["chapterlistid", "dn"]).join(point, ["chapterid", "dn"])
              .join(link, ["pointid", "dn"]))
    return joined.select(
        "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status", "chapter_creator",
        "chapter_createtime", "chapter_courseid", "chapternum", "chapterallnum", "outchapterid",
        "chapterlistname", "pointid", "questionid", "questype", "pointname", "pointyear", "chapter",
        "excisenum", "pointlistid", "pointdescribe", "pointlevel", "typelist", "point_score", "thought",
        "remid", "pointnamelist", "typelistids", "pointlist", "dt", "dn")


def course_dim(t: Mapping[str, DataFrame], dt: str) -> DataFrame:
    """Site courses with their course and each of the course's subjects."""
    site = _day(t["site_course"], dt).select(
        "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
        F.col("creator").alias("sitecourse_creator"), F.col("createtime").alias("sitecourse_createtime"),
        "helppaperstatus", "servertype", "boardid", "showstatus", "dt", "dn")
    course = _day(t["course"], dt).select("courseid", "dn", "majorid", "coursename", "isadvc", "chapterlistid",
                                          "pointlistid")
    subject = _day(t["course_subject"], dt).select("courseid", "dn", "courseeduid", "edusubjectid")
    joined = site.join(course, ["courseid", "dn"]).join(subject, ["courseid", "dn"])
    return joined.select(
        "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
        "sitecourse_creator", "sitecourse_createtime", "helppaperstatus", "servertype", "boardid",
        "showstatus", "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", "courseeduid",
        "edusubjectid", "dt", "dn")


def major_dim(t: Mapping[str, DataFrame], dt: str) -> DataFrame:
    """Majors with their exam website and business line."""
    major = _day(t["major"], dt).select(
        "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence",
        F.col("creator").alias("major_creator"), F.col("createtime").alias("major_createtime"), "dt", "dn")
    site = _day(t["exam_website"], dt).select("siteid", "dn", "sitename", "domain", "multicastserver",
                                              "templateserver", "multicastgateway", "multicastport")
    business = _day(t["business"], dt).select("businessid", "dn", "businessname")
    joined = major.join(site, ["siteid", "dn"]).join(business, ["businessid", "dn"])
    return joined.select(
        "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence", "major_creator",
        "major_createtime", "businessname", "sitename", "domain", "multicastserver", "templateserver",
        "multicastgateway", "multicastport", "dt", "dn")


def paper_dim(t: Mapping[str, DataFrame], dt: str, how: str = "left") -> DataFrame:
    """Published paper views with their paper and, where linked, their exam centre.

    ``how='left'`` keeps views without a centre (centre columns NULL);
    ``how='inner'`` drops them.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    view = _day(t["paper_view"], dt).select(
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
        F.col("creator").alias("paper_view_creator"), F.col("createtime").alias("paper_view_createtime"),
        "paperviewcatid", "modifystatus", "description", "paperuse", "paperdifficult", "testreport",
        "paperuseshow", "dt", "dn")
    link = _day(t["center_paper"], dt).select("paperviewid", "dn", "centerid", "sequence")
    center = _day(t["center"], dt).select("centerid", "dn", "centername", "centeryear", "centertype",
                                          "provideuser", "centerviewtype", "stage")
    paper = _day(t["paper"], dt).select("paperid", "dn", "papercatid", "courseid", "paperyear", "suitnum",
                                        "papername", "totalscore", "chapterid", "chapterlistid")
    with_center = link.join(center, ["centerid", "dn"], how)
    joined = view.join(with_center, ["paperviewid", "dn"], how).join(paper, ["paperid", "dn"])
    return joined.select(
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
        "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description",
        "paperuse", "paperdifficult", "testreport", "paperuseshow", "centerid", "sequence", "centername",
        "centeryear", "centertype", "provideuser", "centerviewtype", "stage", "papercatid", "courseid",
        "paperyear", "suitnum", "papername", "totalscore", "chapterid", "chapterlistid", "dt", "dn")


def question_dim(t: Mapping[str, DataFrame], dt: str) -> DataFrame:
    """Questions with their question type."""
    question = _day(t["question"], dt)
    qtype = _day(t["question_type"], dt).select("questypeid", "dn", "viewtypename", "papertypename", "remark",
                                                "splitscoretype", "description")
    cols = [c for c in fd.QUESTION.columns if c not in ("dt", "dn")]
    return (question.join(qtype, ["questypeid", "dn"])
            .select(*cols, "viewtypename", "papertypename", "remark", "splitscoretype", "description", "dt", "dn"))


def exam_dims(t: Mapping[str, DataFrame], dt: str, paper_how: str = "left",
              cache: bool = False) -> dict[str, DataFrame]:
    """The five dimensions of day ``dt``.

    With ``cache`` they are kept in memory (spilling to disk) after first
    use: they are catalogue-sized, and a report reads each several times
    (size checks, multiplicities, name lookups).  The caller unpersists them.
    """
    dims = {"chapter": chapter_dim(t, dt), "course": course_dim(t, dt), "major": major_dim(t, dt),
            "paper": paper_dim(t, dt, paper_how), "question": question_dim(t, dt)}
    if cache:
        dims = {n: d.persist(StorageLevel.MEMORY_AND_DISK) for n, d in dims.items()}
    return dims


# Join key of each dimension in the answer detail.
DIM_KEYS = {"course": "sitecourseid", "chapter": "chapterid", "major": "majorid", "paper": "paperviewid",
            "question": "questionid"}

ANSWER_COLUMNS = ["userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid", "useranswer",
                  "istrue", "lasttime", "opertype", "paperid", "spendtime", "score", "user_question_answer"]


def answer_detail(answers: DataFrame, dims: Mapping[str, DataFrame], dt: str) -> DataFrame:
    """The wide answer detail: each answer of ``dt`` once per combination of matching dimension rows.

    Dimension columns whose names are already taken are prefixed with the
    dimension name.
    """
    detail = (_day(answers, dt).withColumnRenamed("question_answer", "user_question_answer")
              .select(*ANSWER_COLUMNS, "dt", "dn"))
    taken = set(detail.columns)
    for name, key in DIM_KEYS.items():
        dim = dims[name].drop("dt")
        renames = {c: (c if c not in taken else f"{name}_{c}") for c in dim.columns if c not in (key, "dn")}
        dim = dim.select(key, "dn", *[F.col(c).alias(a) for c, a in renames.items()])
        taken |= set(renames.values())
        detail = detail.join(dim, [key, "dn"])
    return detail


def weighted_answers(answers: DataFrame, dims: Mapping[str, DataFrame], dt: str) -> DataFrame:
    """Answers of ``dt`` that match every dimension, with ``w`` = their number of detail rows.

    ``paperviewname`` comes from the paper dimension; an answer whose view
    carries several names appears once per name.
    """
    out = _day(answers, dt)
    mults = {}
    for name, key in DIM_KEYS.items():
        keys = [key, "dn", "paperviewname"] if name == "paper" else [key, "dn"]
        mults[name] = dims[name].groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_m_{name}"))
    for name, mult in broadcast_all_if_small(mults).items():
        out = out.join(mult, [DIM_KEYS[name], "dn"])
    w = F.lit(1).cast("bigint")
    for name in DIM_KEYS:
        w = w * F.col(f"_m_{name}")
    return out.withColumn("w", w).drop(*[f"_m_{n}" for n in DIM_KEYS])


def _weighted_mean_decimal(value, weight, scale_in: int, precision: int, scale_out: int):
    """Half-up mean of a decimal ``value`` with ``scale_in`` places, weights ``weight``, to ``scale_out`` places.

    Sums are wide enough for any values; a mean that the result type cannot hold is NULL.
    """
    wide = "decimal(38,0)"
    num = F.sum((value * (10 ** scale_in)).cast("decimal(20,0)") * (weight * 10 ** max(scale_out - scale_in, 0)).cast("decimal(10,0)")).cast(wide)
    den = F.sum(F.when(value.isNotNull(), weight))
    fits = (den > 0) & (F.abs(num) < den.cast("decimal(19,0)") * F.lit(10 ** precision).cast("decimal(18,0)"))
    mean = F.when(fits & (F.abs(num) < 2 ** 61), div_half_up(F.when(fits & (F.abs(num) < 2 ** 61), num), den))
    return (mean.cast(wide) / F.lit(10 ** scale_out).cast(wide)).try_cast(f"decimal({precision},{scale_out})")


def paper_averages(weighted: DataFrame) -> DataFrame:
    """Mean score (decimal(4,1)) and mean time spent (decimal(10,1)) per paper view, half-up."""
    w = F.col("w")
    return (weighted.groupBy("paperviewid", "paperviewname", "dt", "dn")
            .agg(_weighted_mean_decimal(F.col("score"), w, 1, 4, 1).alias("avgscore"),
                 _weighted_mean_decimal(F.col("spendtime").cast("decimal(20,0)"), w, 0, 10, 1)
                 .alias("avgspendtime"))
            .select("paperviewid", "paperviewname", "avgscore", "avgspendtime", "dt", "dn"))


def paper_score_range(weighted: DataFrame) -> DataFrame:
    """Highest and lowest score per paper view."""
    return (weighted.groupBy("paperviewid", "paperviewname", "dt", "dn")
            .agg(F.max("score").alias("maxscore"), F.min("score").alias("minscore"))
            .select("paperviewid", "paperviewname", "maxscore", "minscore", "dt", "dn"))


def matched_answers(answers: DataFrame, dims: Mapping[str, DataFrame], dt: str) -> DataFrame:
    """Answers of ``dt`` that match every dimension (semi-joins; answers are not multiplied)."""
    out = _day(answers, dt)
    keys = broadcast_all_if_small({n: dims[n].select(k, "dn").distinct() for n, k in DIM_KEYS.items()})
    for name, key in DIM_KEYS.items():
        out = out.join(keys[name], [key, "dn"], "left_semi")
    return out


def _scorers(answers: DataFrame, dims: Mapping[str, DataFrame], dt: str, n: int, descending: bool) -> DataFrame:
    best = top_distinct_values(matched_answers(answers, dims, dt), ["paperviewid"], "score", n,
                               descending=descending, rank_col="rk")
    names = {
        "course": ["sitecoursename", "coursename"],
        "chapter": ["chaptername", "pointname"],
        "major": ["majorname", "shortname"],
        "paper": ["paperviewname", "papername"],
        "question": [],
    }
    rows = best
    lookups = broadcast_all_if_small({n: dims[n].select(k, "dn", *names[n]) for n, k in DIM_KEYS.items()})
    for name, key in DIM_KEYS.items():
        rows = rows.join(lookups[name], [key, "dn"])
    return rows.select("userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename",
                       "coursename", "majorname", "shortname", "papername", "score", "rk", "dt", "dn")


def paper_top_scorers(answers: DataFrame, dims: Mapping[str, DataFrame], dt: str, n: int = 3) -> DataFrame:
    """Detail rows holding the ``n`` highest distinct scores of each paper view (across sites), ties included.

    The best scores are found from distinct (paper view, score) pairs and
    joined back, so only the kept answers are expanded into detail rows.
    """
    return _scorers(answers, dims, dt, n, descending=True)


def paper_bottom_scorers(answers: DataFrame, dims: Mapping[str, DataFrame], dt: str, n: int = 3) -> DataFrame:
    """Detail rows holding the ``n`` lowest distinct scores of each paper view (across sites), ties included."""
    return _scorers(answers, dims, dt, n, descending=False)


def paper_score_bands(weighted: DataFrame, closed: str = "right", sep: str = ",") -> DataFrame:
    """User ids per paper view and twenty-point score band, ascending, repeats kept, joined by ``sep``."""
    banded = weighted.withColumn("score_segment", band_values("score", SCORE_EDGES, closed))
    keys = ["paperviewid", "paperviewname", "score_segment", "dt", "dn"]
    per_user = banded.groupBy(*keys, "userid").agg(F.sum("w").alias("n"))
    grouped = per_user.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("userid", "n"))).alias("u"))
    ids = F.flatten(F.transform("u", lambda x: F.array_repeat(x["userid"].cast("string"), x["n"].cast("int"))))
    return grouped.select("paperviewid", "paperviewname", "score_segment", F.array_join(ids, sep).alias("userids"),
                          "dt", "dn")


def paper_pass_rate(weighted: DataFrame, inclusive: bool = False) -> DataFrame:
    """Failing and passing detail rows and the passing share per paper view.

    A row passes above 60 (at or above with ``inclusive``) and fails from 0
    up to 60 (below 60 with ``inclusive``).
    """
    s = F.col("score")
    passed = (s >= 60) if inclusive else (s > 60)
    failed = (s >= 0) & ((s < 60) if inclusive else (s <= 60))
    agg = (weighted.groupBy("paperviewid", "paperviewname", "dt", "dn")
           .agg(F.sum(F.when(failed, F.col("w")).otherwise(0)).cast("bigint").alias("unpasscount"),
                F.sum(F.when(passed, F.col("w")).otherwise(0)).cast("bigint").alias("passcount")))
    return agg.select("paperviewid", "paperviewname", "unpasscount", "passcount",
                      ratio_decimal("passcount", F.col("passcount") + F.col("unpasscount"), 2, 4).alias("rate"),
                      "dt", "dn")


def question_error_rate(weighted: DataFrame) -> DataFrame:
    """Wrong (0) and right (1) answer rows per question and the wrong share."""
    agg = (weighted.groupBy("questionid", "dt", "dn")
           .agg(F.sum(F.when(F.col("question_answer") == 0, F.col("w")).otherwise(0)).cast("bigint")
                .alias("errcount"),
                F.sum(F.when(F.col("question_answer") == 1, F.col("w")).otherwise(0)).cast("bigint")
                .alias("rightcount")))
    return agg.select("questionid", "errcount", "rightcount",
                      ratio_decimal("errcount", F.col("errcount") + F.col("rightcount"), 2, 4).alias("rate"),
                      "dt", "dn")


def questions_per_point(point_questions: DataFrame, dt: str) -> DataFrame:
    """Per (point, site): the day's question ids in ascending order, repeats kept, and as comma text."""
    grouped = (_day(point_questions, dt).groupBy("pointid", "dn")
               .agg(F.array_sort(F.collect_list("questionid")).alias("questionids")))
    return grouped.select("pointid", "dn", "questionids",
                          F.array_join(F.transform("questionids", lambda x: x.cast("string")), ",")
                          .alias("questions_text"))


# The daily reports, by what they are computed from.
WEIGHTED_REPORTS = {
    "paper_averages": paper_averages,
    "paper_score_range": paper_score_range,
    "paper_score_bands": paper_score_bands,
    "paper_pass_rate": paper_pass_rate,
    "question_error_rate": question_error_rate,
}
SCORER_REPORTS = {"paper_top_scorers": paper_top_scorers, "paper_bottom_scorers": paper_bottom_scorers}


def exam_report(name: str, answers: DataFrame, dims: Mapping[str, DataFrame], dt: str) -> DataFrame:
    """One daily report for ``dt`` with its default parameters; the others are not planned."""
    if name in SCORER_REPORTS:
        return SCORER_REPORTS[name](answers, dims, dt)
    return WEIGHTED_REPORTS[name](weighted_answers(answers, dims, dt))


def exam_reports(answers: DataFrame, dims: Mapping[str, DataFrame], dt: str) -> dict[str, DataFrame]:
    """The seven daily reports for ``dt`` with their default parameters."""
    weighted = weighted_answers(answers, dims, dt)
    return ({name: report(weighted) for name, report in WEIGHTED_REPORTS.items()}
            | {name: report(answers, dims, dt) for name, report in SCORER_REPORTS.items()})


# --------------------------------------------------------------------------
# The same results in DuckDB SQL: dimensions and the materialised detail fan-out
# --------------------------------------------------------------------------

_FEED_CTES = ",\n".join(f"f_{spec.name} AS ({fd.feed_accepted_sql(spec)})" for spec in fd.EXAM_FEEDS)


def _latest_day_sql(feed: str) -> str:
    return f"the_day AS (SELECT max(dt) AS dt FROM f_{feed} WHERE regexp_full_match(dt, '[0-9]{{8}}'))"


def _same(a: str, b: str, key: str, key_b: str | None = None) -> str:
    return f"{b}.{key_b or key} = {a}.{key} AND {b}.dn = {a}.dn AND {b}.dt = {a}.dt"


_DIM_CTES = f"""
chapter_dim AS (
  SELECT c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, c.status,
    c.creator AS chapter_creator, c.createtime AS chapter_createtime, c.courseid AS chapter_courseid,
    c.chapternum, l.chapterallnum, c.outchapterid, l.chapterlistname, p.pointid, q.questionid, q.questype,
    p.pointname, p.pointyear, p.chapter, p.excisenum, p.pointlistid, p.pointdescribe, p.pointlevel,
    p.typelist, p.score AS point_score, p.thought, p.remid, p.pointnamelist, p.typelistids, p.pointlist,
    c.dt, c.dn
  FROM f_chapter c
  JOIN f_chapter_list l ON {_same('c', 'l', 'chapterlistid')}
  JOIN f_point p ON {_same('c', 'p', 'chapterid')}
  JOIN f_point_question q ON {_same('p', 'q', 'pointid')}
  WHERE c.dt = (SELECT dt FROM the_day)
),
course_dim AS (
  SELECT s.sitecourseid, s.siteid, s.courseid, s.sitecoursename, s.coursechapter, s.sequence, s.status,
    s.creator AS sitecourse_creator, s.createtime AS sitecourse_createtime, s.helppaperstatus, s.servertype,
    s.boardid, s.showstatus, c.majorid, c.coursename, c.isadvc, c.chapterlistid, c.pointlistid,
    j.courseeduid, j.edusubjectid, s.dt, s.dn
  FROM f_site_course s
  JOIN f_course c ON {_same('s', 'c', 'courseid')}
  JOIN f_course_subject j ON {_same('s', 'j', 'courseid')}
  WHERE s.dt = (SELECT dt FROM the_day)
),
major_dim AS (
  SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence,
    m.creator AS major_creator, m.createtime AS major_createtime, b.businessname, w.sitename, w.domain,
    w.multicastserver, w.templateserver, w.multicastgateway, w.multicastport, m.dt, m.dn
  FROM f_major m
  JOIN f_exam_website w ON {_same('m', 'w', 'siteid')}
  JOIN f_business b ON {_same('m', 'b', 'businessid')}
  WHERE m.dt = (SELECT dt FROM the_day)
),
paper_dim AS (
  SELECT v.paperviewid, v.paperid, v.paperviewname, v.paperparam, v.openstatus, v.explainurl, v.iscontest,
    v.contesttime, v.conteststarttime, v.contestendtime, v.contesttimelimit, v.dayiid, v.status,
    v.creator AS paper_view_creator, v.createtime AS paper_view_createtime, v.paperviewcatid, v.modifystatus,
    v.description, v.paperuse, v.paperdifficult, v.testreport, v.paperuseshow, lc.centerid, lc.sequence,
    lc.centername, lc.centeryear, lc.centertype, lc.provideuser, lc.centerviewtype, lc.stage, p.papercatid,
    p.courseid, p.paperyear, p.suitnum, p.papername, p.totalscore, p.chapterid, p.chapterlistid, v.dt, v.dn
  FROM f_paper_view v
  LEFT JOIN (
    SELECT k.paperviewid, k.centerid, k.sequence, k.dt, k.dn, c.centername, c.centeryear, c.centertype,
      c.provideuser, c.centerviewtype, c.stage
    FROM f_center_paper k LEFT JOIN f_center c ON {_same('k', 'c', 'centerid')}
  ) lc ON {_same('v', 'lc', 'paperviewid')}
  JOIN f_paper p ON {_same('v', 'p', 'paperid')}
  WHERE v.dt = (SELECT dt FROM the_day)
),
question_dim AS (
  SELECT q.questionid, q.parentid, q.questypeid, q.quesviewtype, q.content, q.answer, q.analysis,
    q.limitminute, q.score, q.splitscore, q.status, q.optnum, q.lecture, q.creator, q.createtime,
    q.modifystatus, q.attanswer, q.questag, q.vanalysisaddr, q.difficulty, q.quesskill, q.vdeoaddr,
    t.viewtypename, t.papertypename, t.remark, t.splitscoretype, t.description, q.dt, q.dn
  FROM f_question q JOIN f_question_type t ON {_same('q', 't', 'questypeid')}
  WHERE q.dt = (SELECT dt FROM the_day)
)"""

CHAPTER_DIM_SQL = f"WITH {_FEED_CTES},\n{_latest_day_sql('chapter')},{_DIM_CTES}\nSELECT * FROM chapter_dim"
COURSE_DIM_SQL = f"WITH {_FEED_CTES},\n{_latest_day_sql('site_course')},{_DIM_CTES}\nSELECT * FROM course_dim"
MAJOR_DIM_SQL = f"WITH {_FEED_CTES},\n{_latest_day_sql('major')},{_DIM_CTES}\nSELECT * FROM major_dim"
PAPER_DIM_SQL = f"WITH {_FEED_CTES},\n{_latest_day_sql('paper_view')},{_DIM_CTES}\nSELECT * FROM paper_dim"
QUESTION_DIM_SQL = f"WITH {_FEED_CTES},\n{_latest_day_sql('question')},{_DIM_CTES}\nSELECT * FROM question_dim"

INGEST_ANSWER_SQL = fd.feed_accepted_sql(fd.ANSWER)
INGEST_QUESTION_SQL = fd.feed_accepted_sql(fd.QUESTION)

QUESTIONS_PER_POINT_SQL = f"""WITH {_FEED_CTES},
{_latest_day_sql('point_question')}
SELECT pointid, dn, list_sort(list(questionid)) AS questionids,
  array_to_string(list_sort(list(questionid)), ',') AS questions_text
FROM f_point_question WHERE dt = (SELECT dt FROM the_day) GROUP BY pointid, dn
"""

_DETAIL_CTES = f"""WITH {_FEED_CTES},
{_latest_day_sql('answer')},{_DIM_CTES},
detail AS (
  SELECT a.userid, a.paperviewid, a.chapterid, a.sitecourseid, a.questionid, a.majorid, a.spendtime, a.score,
    a.question_answer AS user_question_answer, p.paperviewname, p.papername, ch.chaptername, ch.pointname,
    co.sitecoursename, co.coursename, m.majorname, m.shortname, a.dt, a.dn
  FROM f_answer a
  JOIN course_dim co ON co.sitecourseid = a.sitecourseid AND co.dn = a.dn
  JOIN chapter_dim ch ON ch.chapterid = a.chapterid AND ch.dn = a.dn
  JOIN major_dim m ON m.majorid = a.majorid AND m.dn = a.dn
  JOIN paper_dim p ON p.paperviewid = a.paperviewid AND p.dn = a.dn
  JOIN question_dim q ON q.questionid = a.questionid AND q.dn = a.dn
  WHERE a.dt = (SELECT dt FROM the_day)
)"""

_HALF_UP_TENTHS = ("CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) "
                   "ELSE -((-2 * {s} + {n}) // (2 * {n})) END")

PAPER_AVERAGES_SQL = _DETAIL_CTES + """
SELECT paperviewid, paperviewname,
  CAST(""" + _HALF_UP_TENTHS.format(s="ss", n="ns") + """ / 10 AS DECIMAL(4,1)) AS avgscore,
  CAST(""" + _HALF_UP_TENTHS.format(s="st", n="nt") + """ / 10 AS DECIMAL(10,1)) AS avgspendtime,
  dt, dn FROM (
  SELECT paperviewid, paperviewname, dt, dn,
    sum(CAST(score * 10 AS BIGINT)) AS ss, count(score) AS ns,
    sum(CAST(spendtime AS HUGEINT) * 10) AS st, count(*) AS nt
  FROM detail GROUP BY paperviewid, paperviewname, dt, dn)
"""

PAPER_SCORE_RANGE_SQL = _DETAIL_CTES + """
SELECT paperviewid, paperviewname, max(score) AS maxscore, min(score) AS minscore, dt, dn
FROM detail GROUP BY paperviewid, paperviewname, dt, dn
"""

_SCORERS_SQL = _DETAIL_CTES + """
SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename, majorname,
  shortname, papername, score, CAST(rk AS INTEGER) AS rk, dt, dn FROM (
  SELECT *, dense_rank() OVER (PARTITION BY paperviewid ORDER BY score {order}) AS rk
  FROM detail WHERE score IS NOT NULL) WHERE rk <= 3
"""
PAPER_TOP_SCORERS_SQL = _SCORERS_SQL.replace("{order}", "DESC")
PAPER_BOTTOM_SCORERS_SQL = _SCORERS_SQL.replace("{order}", "ASC")

PAPER_SCORE_BANDS_SQL = _DETAIL_CTES + """
SELECT paperviewid, paperviewname, score_segment,
  array_to_string(list_sort(list(userid)), ',') AS userids, dt, dn FROM (
  SELECT *, CASE WHEN score >= 0 AND score <= 20 THEN '0-20' WHEN score > 20 AND score <= 40 THEN '20-40'
                 WHEN score > 40 AND score <= 60 THEN '40-60' WHEN score > 60 AND score <= 80 THEN '60-80'
                 WHEN score > 80 AND score <= 100 THEN '80-100' END AS score_segment
  FROM detail)
GROUP BY paperviewid, paperviewname, score_segment, dt, dn
"""

PAPER_PASS_RATE_SQL = _DETAIL_CTES + """
SELECT paperviewid, paperviewname, unpasscount, passcount,
  CASE WHEN passcount + unpasscount = 0 THEN NULL
       ELSE CAST(((2 * passcount * 100 + (passcount + unpasscount)) // (2 * (passcount + unpasscount)))
                 / 100 AS DECIMAL(4,2)) END AS rate, dt, dn FROM (
  SELECT paperviewid, paperviewname, dt, dn,
    count(*) FILTER (WHERE score >= 0 AND score <= 60) AS unpasscount,
    count(*) FILTER (WHERE score > 60) AS passcount
  FROM detail GROUP BY paperviewid, paperviewname, dt, dn)
"""

QUESTION_ERROR_RATE_SQL = _DETAIL_CTES + """
SELECT questionid, errcount, rightcount,
  CASE WHEN errcount + rightcount = 0 THEN NULL
       ELSE CAST(((2 * errcount * 100 + (errcount + rightcount)) // (2 * (errcount + rightcount)))
                 / 100 AS DECIMAL(4,2)) END AS rate, dt, dn FROM (
  SELECT questionid, dt, dn,
    count(*) FILTER (WHERE user_question_answer = 0) AS errcount,
    count(*) FILTER (WHERE user_question_answer = 1) AS rightcount
  FROM detail GROUP BY questionid, dt, dn)
"""

USER_DEFINED_MEAN_SQL = f"""WITH f_answer AS ({fd.feed_accepted_sql(fd.ANSWER)})
SELECT paperviewid, avg(spendtime) AS mean_spendtime FROM f_answer GROUP BY paperviewid
"""

# Rows per report for the day, in DuckDB SQL.
EXAM_REPORTS_DAILY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, max(dt) AS dt, count(*) AS rows FROM ({sql})"
    for name, sql in (("paper_averages", PAPER_AVERAGES_SQL), ("paper_score_range", PAPER_SCORE_RANGE_SQL),
                      ("paper_top_scorers", PAPER_TOP_SCORERS_SQL),
                      ("paper_bottom_scorers", PAPER_BOTTOM_SCORERS_SQL),
                      ("paper_score_bands", PAPER_SCORE_BANDS_SQL), ("paper_pass_rate", PAPER_PASS_RATE_SQL),
                      ("question_error_rate", QUESTION_ERROR_RATE_SQL)))
