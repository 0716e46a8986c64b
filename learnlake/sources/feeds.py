"""JSON feed ingestion: one declaration per feed over one generic parser.

Feed rules, shared by every feed:

* a line must be one JSON object; blank, junk and truncated lines are rejected;
* numbers may arrive bare or quoted;
* an absent or JSON-null integer field becomes 0, an absent or JSON-null
  text, decimal or time field becomes NULL;
* an integer, decimal or time field holding anything else - the text
  ``null`` included - rejects the line; decimals must use plain notation
  and are rounded half-up to the declared scale;
* a line lacking a required key (``dt``/``dn`` for dated feeds) is rejected;
* text is kept exactly as given.

Each line is parsed once with ``from_json`` into string fields (which keeps
a number's text), validated and cast in the same projection.  Accepted and
rejected rows come out of one parse, so a loader can persist it and write
both the detail table and the quarantine from a single read of the feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


CORRUPT = "_corrupt_record"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Field:
    """One typed field: ``kind`` is ``int``, ``str``, ``dec`` or ``ts``."""

    name: str
    kind: str = "str"
    keys: tuple[str, ...] = ()
    precision: int = 10
    scale: int = 4

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)

    @property
    def spark_type(self) -> str:
        return {"int": "bigint", "str": "string", "ts": "timestamp_ntz"}.get(
            self.kind, f"decimal({self.precision},{self.scale})")


@dataclass(frozen=True)
class FeedSpec:
    """A feed: where its lines live, its fields and the keys a line must carry."""

    name: str
    table: str
    fields: tuple[Field, ...]
    required: tuple[str, ...] = ("dt", "dn")
    partition_by: tuple[str, ...] = ("dt", "dn")
    selector: str | None = field(default=None)

    @property
    def feed_value(self) -> str:
        return self.selector or self.name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


def _fields(text: str, **special: Field) -> tuple[Field, ...]:
    """Build fields from ``"name:kind name ..."`` text; ``special`` overrides entries."""
    out = []
    for token in text.split():
        name, _, kind = token.partition(":")
        out.append(special.get(name, Field(name, kind or "str")))
    return tuple(out)


_SCORE = dict(precision=4, scale=1)
_SEQ = Field("sequence", "str", keys=("sequence", "sequece", "sequnece"))

# Member warehouse feeds (member_feed) and their lookups (dim_feed).
MEMBER = FeedSpec("member", "member_feed", _fields(
    "uid:int ad_id:int birthday email fullname iconurl lastlogin mailaddr memberlevel password "
    "paymoney phone qq register regupdatetime unitname userip zipcode dt dn"))
REGISTRATION = FeedSpec("registration", "member_feed", _fields(
    "uid:int appkey appregurl bdp_uuid createtime isranreg regsource websiteid:int dt dn"))
MEMBER_PAYMENT = FeedSpec("member_payment", "member_feed", _fields(
    "uid:int paymoney:dec siteid:int vip_id:int dt dn"))
AD = FeedSpec("ad", "dim_feed", _fields("adid:int adname dn"), required=("dn",), partition_by=("dn",))
WEBSITE = FeedSpec("website", "dim_feed", _fields("siteid:int sitename siteurl delete:int createtime creator dn"),
                   required=("dn",), partition_by=("dn",))
VIP_LEVEL = FeedSpec("vip_level", "dim_feed", _fields(
    "vip_id:int vip_level start_time end_time last_modify_time max_free min_free next_level operator dn"),
    required=("dn",), partition_by=("dn",))

# Exam warehouse feeds (dim_feed) and user answers (answer_feed).
CHAPTER = FeedSpec("chapter", "dim_feed", _fields(
    "chapterid:int chapterlistid:int chaptername sequence showstatus status creator createtime "
    "courseid:int chapternum:int outchapterid:int dt dn", sequence=_SEQ))
CHAPTER_LIST = FeedSpec("chapter_list", "dim_feed", _fields(
    "chapterlistid:int chapterlistname courseid:int chapterallnum:int sequence status creator createtime dt dn",
    sequence=_SEQ))
POINT = FeedSpec("point", "dim_feed", _fields(
    "pointid:int courseid:int pointname pointyear chapter creator createtime status modifystatus "
    "excisenum:int pointlistid:int chapterid:int sequence pointdescribe pointlevel typelist score "
    "thought remid pointnamelist typelistids pointlist dt dn",
    sequence=_SEQ, score=Field("score", "dec", **_SCORE)))
POINT_QUESTION = FeedSpec("point_question", "dim_feed", _fields(
    "pointid:int questionid:int questype:int creator createtime dt dn"))
SITE_COURSE = FeedSpec("site_course", "dim_feed", _fields(
    "sitecourseid:int siteid:int courseid:int sitecoursename coursechapter sequence status creator "
    "createtime helppaperstatus servertype boardid:int showstatus dt dn", sequence=_SEQ))
COURSE = FeedSpec("course", "dim_feed", _fields(
    "courseid:int majorid:int coursename coursechapter sequence isadvc creator createtime status "
    "chapterlistid:int pointlistid:int dt dn", sequence=_SEQ))
COURSE_SUBJECT = FeedSpec("course_subject", "dim_feed", _fields(
    "courseeduid:int edusubjectid:int courseid:int creator createtime majorid:int dt dn"))
EXAM_WEBSITE = FeedSpec("exam_website", "dim_feed", _fields(
    "siteid:int sitename domain sequence multicastserver templateserver status creator createtime "
    "multicastgateway multicastport dt dn", sequence=_SEQ))
MAJOR = FeedSpec("major", "dim_feed", _fields(
    "majorid:int businessid:int siteid:int majorname shortname status sequence creator createtime "
    "columm_sitetype dt dn", sequence=_SEQ))
BUSINESS = FeedSpec("business", "dim_feed", _fields(
    "businessid:int businessname sequence status creator createtime siteid:int dt dn", sequence=_SEQ))
PAPER_VIEW = FeedSpec("paper_view", "dim_feed", _fields(
    "paperviewid:int paperid:int paperviewname paperparam openstatus explainurl iscontest contesttime "
    "conteststarttime contestendtime contesttimelimit dayiid:int status creator createtime "
    "paperviewcatid:int modifystatus description papertype downurl paperuse paperdifficult testreport "
    "paperuseshow dt dn"))
CENTER_PAPER = FeedSpec("center_paper", "dim_feed", _fields(
    "paperviewid:int centerid:int openstatus sequence creator createtime dt dn", sequence=_SEQ))
PAPER = FeedSpec("paper", "dim_feed", _fields(
    "paperid:int papercatid:int courseid:int paperyear chapter suitnum papername status creator "
    "createtime totalscore chapterid:int chapterlistid:int dt dn",
    totalscore=Field("totalscore", "dec", **_SCORE)))
CENTER = FeedSpec("center", "dim_feed", _fields(
    "centerid:int centername centeryear centertype openstatus centerparam description creator "
    "createtime sequence provideuser centerviewtype stage dt dn", sequence=_SEQ))
QUESTION = FeedSpec("question", "dim_feed", _fields(
    "questionid:int parentid:int questypeid:int quesviewtype:int content answer analysis limitminute "
    "score splitscore status optnum:int lecture creator createtime modifystatus attanswer questag "
    "vanalysisaddr difficulty quesskill vdeoaddr dt dn",
    score=Field("score", "dec", **_SCORE), splitscore=Field("splitscore", "dec", **_SCORE)))
QUESTION_TYPE = FeedSpec("question_type", "dim_feed", _fields(
    "quesviewtype:int viewtypename questypeid:int description status creator createtime papertypename "
    "sequence remark splitscoretype dt dn", sequence=_SEQ))
ANSWER = FeedSpec("answer", "answer_feed", _fields(
    "userid:int paperviewid:int chapterid:int sitecourseid:int questionid:int majorid:int useranswer "
    "istrue lasttime opertype paperid:int spendtime:int score question_answer:int dt dn",
    score=Field("score", "dec", **_SCORE)))

# Course sales feeds: catalogue (dim_feed), cart lines and payments (sale_feed).
SALE_COURSE = FeedSpec("sale_course", "dim_feed", _fields(
    "courseid:int coursename status pointlistid:int majorid:int chapterid:int chaptername "
    "edusubjectid:int edusubjectname teacherid:int teachername coursemanager money:dec dt dn"))
CART = FeedSpec("cart", "sale_feed", _fields(
    "courseid:int orderid coursename discount:dec sellmoney:dec createtime:ts dt dn"),
    required=("orderid", "dt", "dn"))
COURSE_PAYMENT = FeedSpec("course_payment", "sale_feed", _fields(
    "orderid paymoney:dec discount:dec createtime dt dn",
    createtime=Field("createtime", "ts", keys=("createitme", "createtime"))),
    required=("orderid", "dt", "dn"))

MEMBER_FEEDS = (MEMBER, REGISTRATION, MEMBER_PAYMENT, AD, WEBSITE, VIP_LEVEL)
EXAM_FEEDS = (CHAPTER, CHAPTER_LIST, POINT, POINT_QUESTION, SITE_COURSE, COURSE, COURSE_SUBJECT,
              EXAM_WEBSITE, MAJOR, BUSINESS, PAPER_VIEW, CENTER_PAPER, PAPER, CENTER, QUESTION,
              QUESTION_TYPE, ANSWER)
SALE_FEEDS = (SALE_COURSE, CART, COURSE_PAYMENT)
ALL_FEEDS = {spec.name: spec for spec in MEMBER_FEEDS + EXAM_FEEDS + SALE_FEEDS}


def feed_lines(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """The raw lines of one feed from its landing table (a pushed-down filter on ``feed``)."""
    if "feed" in table.columns:
        return table.where(F.col("feed") == spec.feed_value).select("line")
    return table.select("line")


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    Filters on fields of a parsed struct would otherwise be pushed below the
    projection and repeat the whole JSON parse for every field they test.
    A one-element ``explode`` is a generator, which predicates on its output
    cannot be pushed through.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def _raw_schema(spec: FeedSpec) -> T.StructType:
    keys = list(dict.fromkeys(k for f in spec.fields for k in f.json_keys))
    return T.StructType([T.StructField(k, T.StringType()) for k in keys]
                        + [T.StructField(CORRUPT, T.StringType())])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _raw_sql(f: Field) -> str:
    values = [f"_j.{_q(k)}" for k in f.json_keys]
    return values[0] if len(values) == 1 else f"coalesce({', '.join(values)})"


def one_json_object(text: str) -> str:
    """SQL condition: the column ``text`` holds exactly one JSON object and nothing else but white space.

    ``from_json`` reads the first object of a text and ignores what follows.
    Put into an array before an end mark, the text is one value only if the
    mark is the second element.
    """
    bare = f"btrim({text}, ' \\t\\r\\n')"
    return (f"coalesce(startswith({bare}, '{{') AND endswith({bare}, '}}') "
            f"AND get_json_object(concat('[', {text}, ',\"end of line\"]'), '$[1]') = 'end of line', false)")


def _number_sql(f: Field, raw: str) -> str:
    """A decimal field's text as the line has it, since ``from_json`` writes 0.0005 as 5.0E-4 and 1e2 as 100.0.

    The number is searched in lines without inner objects; others are parsed
    once more, so that only the outer object's value counts.
    """
    number = f'"({"|".join(f.json_keys)})"\\\\s*:\\\\s*(-?[0-9][-+.0-9eE]*)'
    flat = f"coalesce(nullif(regexp_extract(line, '{number}', 2), ''), {raw})"
    found = [f"variant_get(try_parse_json(line), '$.{k}')" for k in f.json_keys]
    value = found[0] if len(found) == 1 else f"coalesce({', '.join(found)})"
    outer = f"coalesce(if(schema_of_variant({value}) = 'DOUBLE', 'not plain', try_variant_get({value}, '$', 'string')), {raw})"
    return f"if(instr(substring(line, instr(line, '{{') + 1), '{{') = 0, {flat}, {outer})"


def _typed_sql(f: Field) -> tuple[str, str | None]:
    """(typed value, is-bad condition) for one field, as Spark SQL text."""
    raw = _raw_sql(f)
    if f.kind == "int":
        return (f"coalesce(try_cast({raw} AS BIGINT), 0L)",
                f"({raw} IS NOT NULL AND NOT coalesce({raw} RLIKE '^-?[0-9]+$' "
                f"AND try_cast({raw} AS BIGINT) IS NOT NULL, false))")
    if f.kind == "dec":
        t = f"DECIMAL({f.precision},{f.scale})"
        raw = _number_sql(f, raw)
        return (f"try_cast({raw} AS {t})",
                f"({raw} IS NOT NULL AND NOT coalesce({raw} RLIKE '^-?[0-9]+(\\\\.[0-9]+)?$' "
                f"AND try_cast({raw} AS {t}) IS NOT NULL, false))")
    if f.kind == "ts":
        value = f"CAST(try_to_timestamp({raw}, '{TIME_FORMAT}') AS TIMESTAMP_NTZ)"
        return value, f"({raw} IS NOT NULL AND {value} IS NULL)"
    return raw, None


def parse_feed(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Parse raw feed lines into typed columns plus ``accepted`` and the raw ``line``.

    Every input line gives exactly one output row, so accepted plus rejected
    rows always equal the lines read.  The expressions are generated as SQL
    text, so building the plan costs a handful of calls however wide the
    feed is.
    """
    ddl = ", ".join(f"{_q(fl.name)} STRING" for fl in _raw_schema(spec).fields)
    parsed = (f"from_json(line, '{ddl}', map('mode', 'PERMISSIVE', 'allowSingleQuotes', 'false', "
              f"'columnNameOfCorruptRecord', '{CORRUPT}'))")
    staged = lines.selectExpr("line", f"explode(array({parsed})) AS _j")
    checks = ["_j IS NOT NULL", f"_j.{CORRUPT} IS NULL", one_json_object("line")]
    values = []
    for f in spec.fields:
        value, bad = _typed_sql(f)
        values.append(f"{value} AS {_q(f.name)}")
        if bad:
            checks.append(f"NOT coalesce({bad}, false)")
        if f.name in spec.required:
            checks.append(f"{_raw_sql(f)} IS NOT NULL")
    accepted = f"coalesce({' AND '.join(checks)}, false) AS accepted"
    return staged.selectExpr(*values, accepted, "line")


def accepted_rows(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows of lines that passed the feed rules."""
    return parsed.where("accepted").select(*spec.columns)


def rejected_rows(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Quarantine rows: the feed name and the raw line."""
    return parsed.where(~F.col("accepted")).select(F.lit(spec.name).alias("feed"), "line")


def ingest(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Accepted, typed rows of feed ``spec`` from its landing table."""
    return accepted_rows(parse_feed(feed_lines(table, spec), spec), spec)


def line_counts(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row: feed, lines, accepted, rejected."""
    return parsed.agg(F.lit(spec.name).alias("feed"),
                      F.count(F.lit(1)).alias("lines"),
                      F.count_if("accepted").alias("accepted"),
                      F.count_if(~F.col("accepted")).alias("rejected"))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL: the same rules written as SQL, generated per feed
# --------------------------------------------------------------------------

def _sql_quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_raw(f: Field) -> str:
    vals = [f"json_extract_string(j, {_sql_quote('$.' + k)})" for k in f.json_keys]
    return vals[0] if len(vals) == 1 else f"coalesce({', '.join(vals)})"


def feed_parse_sql(spec: FeedSpec) -> str:
    """DuckDB SELECT producing the typed columns, ``accepted`` and ``line`` for one feed."""
    where = f"WHERE feed = {_sql_quote(spec.feed_value)}" if spec.table != "answer_feed" else ""
    obj = "(j IS NOT NULL)"
    parts, bads = [], []
    for f in spec.fields:
        raw = _sql_raw(f)
        if f.kind == "int":
            parts.append(f"coalesce(TRY_CAST({raw} AS BIGINT), 0) AS {f.name}")
            bads.append(f"({raw} IS NOT NULL AND NOT coalesce(regexp_full_match({raw}, '-?[0-9]+') "
                        f"AND TRY_CAST({raw} AS BIGINT) IS NOT NULL, false))")
        elif f.kind == "dec":
            t = f"DECIMAL({f.precision},{f.scale})"
            parts.append(f"TRY_CAST({raw} AS {t}) AS {f.name}")
            bads.append(f"({raw} IS NOT NULL AND NOT coalesce(regexp_full_match({raw}, '-?[0-9]+(\\.[0-9]+)?') "
                        f"AND TRY_CAST({raw} AS {t}) IS NOT NULL, false))")
        elif f.kind == "ts":
            parts.append(f"try_strptime({raw}, '%Y-%m-%d %H:%M:%S') AS {f.name}")
            bads.append(f"({raw} IS NOT NULL AND try_strptime({raw}, '%Y-%m-%d %H:%M:%S') IS NULL)")
        else:
            parts.append(f"{raw} AS {f.name}")
        if f.name in spec.required:
            bads.append(f"({raw} IS NULL)")
    accepted = f"coalesce({obj} AND NOT ({' OR '.join(bads) or 'false'}), false)"
    objects = (f"SELECT line, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM "
               f"(SELECT line, CASE WHEN json_valid(line) THEN line END AS v FROM {spec.table} {where})")
    return f"SELECT {', '.join(parts)}, {accepted} AS accepted, line FROM ({objects})"


def feed_accepted_sql(spec: FeedSpec) -> str:
    """DuckDB SELECT of the accepted typed rows of one feed."""
    return f"SELECT {', '.join(spec.columns)} FROM ({feed_parse_sql(spec)}) WHERE accepted"


def feed_counts_sql(specs) -> str:
    """DuckDB query giving feed, lines, accepted, rejected for several feeds."""
    selects = [f"SELECT {_sql_quote(s.name)} AS feed, count(*) AS lines, "
               f"count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS rejected "
               f"FROM ({feed_parse_sql(s)})" for s in specs]
    return "\nUNION ALL\n".join(selects)
