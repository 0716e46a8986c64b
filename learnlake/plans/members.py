"""Member warehouse: typed member tables, the wide daily profile, a type-2
payment history and the member reports.

Joins are all on ``(uid, dn)`` after each input has been reduced to one row
per key, so Spark hash-partitions every side once on the same key and the
join chain needs no further shuffles.  Lookup tables (ads, websites, VIP
levels) are reduced to one row per id and site first; whether they are
broadcast is left to adaptive execution, which decides from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.functions import decode_regsource, mask_phone
from learnlake.operators.aggregates import sum_of_bucket_max
from learnlake.operators.ranking import top_k_per_group
from learnlake.sources import feeds as fd

OPEN_END = "9999-12-31"

MEMBER_COLUMNS = ["ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "phone", "qq",
                  "register", "regupdatetime", "unitname", "userip", "zipcode"]
REG_COLUMNS = ["appkey", "appregurl", "bdp_uuid", "reg_createtime", "isranreg", "regsource", "regsourcename",
               "websiteid"]
PROFILE_COLUMNS = (["uid"] + MEMBER_COLUMNS
                   + ["appkey", "appregurl", "bdp_uuid", "reg_createtime", "isranreg", "regsource",
                      "regsourcename", "adname", "siteid", "sitename", "siteurl", "site_delete",
                      "site_createtime", "site_creator", "vip_id", "vip_level", "vip_start_time",
                      "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free",
                      "vip_next_level", "vip_operator", "paymoney", "dt", "dn"])
REPORT_COLUMNS = ("appregurl", "sitename", "regsourcename", "adname", "memberlevel", "vip_level")

# Type in which payment sums are stored; wider ones can be asked for.
MONEY = "decimal(10,4)"


def ingest_member(member_feed: DataFrame) -> DataFrame:
    """Accepted member records with the phone number masked."""
    return fd.ingest(member_feed, fd.MEMBER).withColumn("phone", mask_phone("phone"))


def ingest_registration(member_feed: DataFrame) -> DataFrame:
    """Accepted registrations with ``regsourcename`` decoded from ``regsource``."""
    regs = fd.ingest(member_feed, fd.REGISTRATION)
    return regs.select("uid", "appkey", "appregurl", "bdp_uuid", "createtime", "isranreg", "regsource",
                       decode_regsource("regsource").alias("regsourcename"), "websiteid", "dt", "dn")


def ingest_member_payment(member_feed: DataFrame) -> DataFrame:
    return fd.ingest(member_feed, fd.MEMBER_PAYMENT)


def ingest_ad(dim_feed: DataFrame) -> DataFrame:
    return fd.ingest(dim_feed, fd.AD)


def ingest_website(dim_feed: DataFrame) -> DataFrame:
    return fd.ingest(dim_feed, fd.WEBSITE)


def ingest_vip_level(dim_feed: DataFrame) -> DataFrame:
    return fd.ingest(dim_feed, fd.VIP_LEVEL)


def _smallest(cols: Sequence[str]):
    """The smallest row of ``cols`` in column order, NULL ranking after every value in each column."""
    fields = []
    for i, c in enumerate(cols):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    return F.min(F.struct(*fields))


def _one_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "_row") -> DataFrame:
    """One deterministic row per key: its smallest row, preferring filled values over NULL."""
    return df.groupBy(*keys).agg(_smallest(cols).alias(name)).select(*keys, *[F.col(f"{name}.{c}") for c in cols])


def stored_money(total: Column, kind: str = MONEY) -> Column:
    """``total`` in the stored money type; a sum that does not fit stops the job instead of being lost."""
    fits = total.try_cast(kind)
    return F.when(total.isNull() | fits.isNotNull(), fits).otherwise(
        F.raise_error(F.concat(F.lit("payment sum does not fit "), F.lit(kind), F.lit(": "), total.cast("string"))).cast(kind))


def member_profile(members: DataFrame, registrations: DataFrame, ads: DataFrame, websites: DataFrame,
                   payments: DataFrame, vip_levels: DataFrame, dt: str, money_type: str = MONEY) -> DataFrame:
    """Wide member profile: one row per (uid, dn) among the members of day ``dt``.

    * member columns from one of the member's rows that day (the smallest, so
      reruns agree); the password is left out;
    * the earliest registration on the site, over all days, by ``createtime``;
    * the ad (``ad_id``) and website (registration ``websiteid``) on the site;
    * ``paymoney``: sum of all the member's payments on the site, NULL if none;
    * VIP fields over the levels of those payments: maxima of level, end,
      modify time and next level, minimum start, and the rest from the lowest
      ``vip_id``.
    """
    day = _one_per_key(members.where(F.col("dt") == dt), ["uid", "dn"], MEMBER_COLUMNS + ["dt"])

    regs = registrations.withColumnRenamed("createtime", "reg_createtime")
    reg_order = ["reg_createtime"] + [c for c in REG_COLUMNS if c != "reg_createtime"]
    earliest = (regs.groupBy("uid", "dn").agg(_smallest(reg_order).alias("_r"))
                .select("uid", "dn", *[F.col(f"_r.{c}").alias(c) for c in REG_COLUMNS]))

    ad = (_one_per_key(ads, ["adid", "dn"], ["adname"]).withColumnRenamed("adid", "ad_id"))
    site = (_one_per_key(websites, ["siteid", "dn"], ["sitename", "siteurl", "delete", "createtime", "creator"])
            .select(F.col("siteid").alias("websiteid"), "dn", F.col("siteid"), "sitename", "siteurl",
                    F.col("delete").alias("site_delete"), F.col("createtime").alias("site_createtime"),
                    F.col("creator").alias("site_creator")))

    pay = (payments.groupBy("uid", "dn")
           .agg(stored_money(F.sum("paymoney"), money_type).alias("paymoney")))
    vip = (payments.select("uid", "dn", "vip_id").distinct()
           .join(vip_levels, ["vip_id", "dn"])
           .groupBy("uid", "dn")
           .agg(F.max("vip_level").alias("vip_level"),
                F.min("start_time").alias("vip_start_time"),
                F.max("end_time").alias("vip_end_time"),
                F.max("last_modify_time").alias("vip_last_modify_time"),
                F.max("next_level").alias("vip_next_level"),
                _smallest(["vip_id", "max_free", "min_free", "operator"]).alias("_low"))
           .select("uid", "dn", "vip_level", "vip_start_time", "vip_end_time", "vip_last_modify_time",
                   "vip_next_level", F.col("_low.vip_id").alias("vip_id"),
                   F.col("_low.max_free").alias("vip_max_free"), F.col("_low.min_free").alias("vip_min_free"),
                   F.col("_low.operator").alias("vip_operator")))

    profile = (day.join(earliest, ["uid", "dn"], "left")
               .join(ad, ["ad_id", "dn"], "left")
               .join(site, ["websiteid", "dn"], "left")
               .join(pay, ["uid", "dn"], "left")
               .join(vip, ["uid", "dn"], "left"))
    return profile.select(*PROFILE_COLUMNS)


def members_by(profile: DataFrame, column: str) -> DataFrame:
    """Members per value of one profile column (URL, site, source, ad, level or VIP level), day and site."""
    return (profile.groupBy(F.col(column).alias("value"), "dt", "dn")
            .agg(F.count("uid").alias("uid_count")))


def member_count_reports(profile: DataFrame) -> DataFrame:
    """Members per value of each report column, per day and site; NULL is its own value."""
    stacked = profile.select(
        "uid", "dt", "dn",
        F.explode(F.array(*[F.struct(F.lit(c).alias("report"), F.col(c).cast("string").alias("value"))
                            for c in REPORT_COLUMNS])).alias("_r"))
    return (stacked.groupBy(F.col("_r.report").alias("report"), F.col("_r.value").alias("value"), "dt", "dn")
            .agg(F.count(F.lit(1)).alias("uid_count")))


def top_paying_members(profile: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest payers per (site name, member level) across sites, ties by uid then dn."""
    order = [F.col("paymoney").desc_nulls_last(), F.col("uid").asc(), F.col("dn").asc()]
    ranked = top_k_per_group(profile, ["sitename", "memberlevel"], order, n, rank_col="rownum")
    return ranked.select("uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename",
                         "vip_level", "paymoney", F.col("rownum").cast("int").alias("rownum"), "dt", "dn")


def is_day(c: str):
    """True for a ``yyyyMMdd`` business day."""
    return F.coalesce(F.col(c).rlike("^[0-9]{8}$") & F.try_to_date(F.col(c), "yyyyMMdd").isNotNull(),
                      F.lit(False))


def _daily_versions(payments: DataFrame, vip_levels: DataFrame) -> DataFrame:
    """One row per (uid, dn, dt): that day's joined payment sum and greatest VIP level."""
    levels = vip_levels.groupBy("vip_id", "dn").agg(F.max("vip_level").alias("vip_level"))
    return (payments.join(levels, ["vip_id", "dn"])
            .groupBy("uid", "dn", "dt")
            .agg(F.sum("paymoney").alias("day_paymoney"), F.max("vip_level").alias("vip_level")))


def _close_versions(daily: DataFrame) -> DataFrame:
    key = Window.partitionBy("uid", "dn").orderBy("start_time")
    running = key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "uid", "dn",
        stored_money(F.sum("day_paymoney").over(running)).alias("paymoney"),
        "vip_level", "start_time",
        F.coalesce(F.lead("start_time").over(key), F.to_date(F.lit(OPEN_END))).alias("end_time"),
        stored_money(F.col("day_paymoney")).alias("day_paymoney"))


def payment_history(payments: DataFrame, vip_levels: DataFrame, dt: str) -> DataFrame:
    """Type-2 history of cumulative payments per (uid, dn), built from every day up to ``dt``.

    Each day with payments that match a VIP level opens a version from that
    day to the next version's start (``9999-12-31`` for the newest);
    ``paymoney`` is the running total.  ``day_paymoney`` keeps each day's own
    amount so that later days can be added without re-reading old payments.
    """
    daily = (_daily_versions(payments.where((F.col("dt") <= dt) & is_day("dt")), vip_levels)
             .withColumn("start_time", F.to_date("dt", "yyyyMMdd")).drop("dt"))
    return _close_versions(daily)


def payment_day(payments: DataFrame, vip_levels: DataFrame, dt: str) -> DataFrame:
    """The versions that day ``dt`` opens, before they are chained to others."""
    return (_daily_versions(payments.where(F.col("dt") == dt), vip_levels)
            .select("uid", "dn", "vip_level", F.to_date(F.lit(dt), "yyyyMMdd").alias("start_time"), "day_paymoney"))


def replace_payment_day(previous: DataFrame, day: DataFrame, dt: str) -> DataFrame:
    """``previous`` with the versions of day ``dt`` replaced by those in ``day``.

    Running totals and end dates of later versions are recomputed, so loading
    days late, twice or out of order gives the same history as loading each
    day once in order.
    """
    columns = ["uid", "dn", "vip_level", "start_time", "day_paymoney"]
    kept = previous.where(F.col("start_time") != F.to_date(F.lit(dt), "yyyyMMdd")).select(*columns)
    return _close_versions(kept.unionByName(day.select(*columns)))


def update_payment_history(previous: DataFrame, payments: DataFrame, vip_levels: DataFrame, dt: str) -> DataFrame:
    """Fold day ``dt`` into an existing history, replacing any earlier load of that day."""
    return replace_payment_day(previous, payment_day(payments, vip_levels, dt), dt)


def member_cohort_revenue(registrations: DataFrame, payments: DataFrame) -> DataFrame:
    """Payers and revenue per registration day, site and days since registration.

    A member is a (uid, dn) and belongs to the day of its earliest
    registration; ``members`` counts the whole cohort.  Rows with uid 0 or
    without a calendar day, payments before registration and payments of
    members without one are ignored.
    """
    dated = lambda df: df.where(is_day("dt") & (F.col("uid") != 0)).withColumn("day", F.to_date("dt", "yyyyMMdd"))
    joined = dated(registrations).groupBy("uid", "dn").agg(F.min("day").alias("cohort"))
    sizes = joined.groupBy("cohort", "dn").agg(F.count("*").alias("members"))
    spent = dated(payments).groupBy("uid", "dn", "day").agg(F.sum("paymoney").alias("paymoney"))
    ages = (spent.join(joined, ["uid", "dn"]).withColumn("age", F.date_diff("day", "cohort")).where("age >= 0")
            .groupBy("cohort", "dn", "age").agg(F.count("*").alias("payers"), F.sum("paymoney").cast("decimal(20,4)").alias("paymoney")))
    return ages.join(sizes, ["cohort", "dn"]).select("cohort", "dn", "age", "members", "payers", "paymoney")


def member_payment_cogroup(payments: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per uid in either input: sorted payment amounts and sorted registration source names."""
    pays = payments.groupBy("uid").agg(F.array_sort(F.collect_list("paymoney")).alias("paymoneys"))
    srcs = registrations.groupBy("uid").agg(F.array_sort(F.collect_list("regsourcename")).alias("regsources"))
    return (pays.join(srcs, "uid", "full")
            .select("uid",
                    F.coalesce("paymoneys", F.array().cast("array<decimal(10,4)>")).alias("paymoneys"),
                    F.coalesce("regsources", F.array().cast("array<string>")).alias("regsources")))


def distinct_feed_lines(member_feed: DataFrame) -> DataFrame:
    """The feed with exactly repeated (feed, line) pairs removed."""
    return member_feed.select("feed", "line").distinct()


def sum_of_daily_max_payment(payments: DataFrame, floor: float | None = None) -> DataFrame:
    """Per site: the sum over days of the day's largest payment, raised to ``floor`` when given."""
    floor_value = None if floor is None else F.lit(floor).cast("decimal(10,4)")
    totals = sum_of_bucket_max(payments, ["dn"], "dt", "paymoney", floor=floor_value)
    return totals.select("dn", F.col("total").cast("decimal(20,4)").alias("total"))


def payment_totals_for_days(payments: DataFrame, days: Sequence[str]) -> DataFrame:
    """Payment total and count for each listed day that has payments."""
    return (payments.where(F.col("dt").isin(list(days)))
            .groupBy("dt")
            .agg(F.sum("paymoney").cast("decimal(20,4)").alias("total"),
                 F.count(F.lit(1)).alias("payments")))


def registration_source_map(registrations: DataFrame) -> DataFrame:
    """Per site, a map from registration source name to its number of registrations."""
    counts = registrations.groupBy("dn", "regsourcename").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("dn").agg(
        F.map_from_entries(F.collect_list(F.struct("regsourcename", "n"))).alias("source_counts"))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL over the landing tables
# --------------------------------------------------------------------------

_MASK_SQL = ("CASE WHEN phone IS NULL THEN NULL WHEN length(phone) >= 7 "
             "THEN substr(phone, 1, 3) || '****' || substr(phone, 8) ELSE '****' END")
_REGSOURCE_SQL = ("CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'MOBILE' WHEN '3' THEN 'APP' "
                  "WHEN '4' THEN 'WECHAT' ELSE 'type illegal' END")

INGEST_MEMBER_SQL = (
    "SELECT uid, ad_id, birthday, email, fullname, iconurl, lastlogin, mailaddr, memberlevel, password, "
    f"paymoney, {_MASK_SQL} AS phone, qq, register, regupdatetime, unitname, userip, zipcode, dt, dn "
    f"FROM ({fd.feed_accepted_sql(fd.MEMBER)})")

INGEST_REGISTRATION_SQL = (
    "SELECT uid, appkey, appregurl, bdp_uuid, createtime, isranreg, regsource, "
    f"{_REGSOURCE_SQL} AS regsourcename, websiteid, dt, dn FROM ({fd.feed_accepted_sql(fd.REGISTRATION)})")

_MEMBER_CTES = f"""
members AS ({INGEST_MEMBER_SQL}),
regs AS ({INGEST_REGISTRATION_SQL}),
payments AS ({fd.feed_accepted_sql(fd.MEMBER_PAYMENT)}),
ads AS ({fd.feed_accepted_sql(fd.AD)}),
websites AS ({fd.feed_accepted_sql(fd.WEBSITE)}),
vips AS ({fd.feed_accepted_sql(fd.VIP_LEVEL)})"""

_PROFILE_CTES = _MEMBER_CTES + """,
the_day AS (SELECT max(dt) AS dt FROM members WHERE regexp_full_match(dt, '[0-9]{8}')),
day_members AS (
  SELECT uid, dn, min({'ad_id': ad_id, 'fullname': fullname, 'iconurl': iconurl, 'lastlogin': lastlogin,
    'mailaddr': mailaddr, 'memberlevel': memberlevel, 'phone': phone, 'qq': qq, 'register': register,
    'regupdatetime': regupdatetime, 'unitname': unitname, 'userip': userip, 'zipcode': zipcode, 'dt': dt}) AS m
  FROM members WHERE dt = (SELECT dt FROM the_day) GROUP BY uid, dn
),
earliest AS (
  SELECT uid, dn, min({'nt': createtime IS NULL, 'reg_createtime': createtime, 'appkey': appkey,
    'appregurl': appregurl, 'bdp_uuid': bdp_uuid, 'isranreg': isranreg, 'regsource': regsource,
    'regsourcename': regsourcename, 'websiteid': websiteid}) AS r
  FROM regs GROUP BY uid, dn
),
ad AS (SELECT adid, dn, min(adname) AS adname FROM ads GROUP BY adid, dn),
site AS (
  SELECT siteid, dn, min({'sitename': sitename, 'siteurl': siteurl, 'delete': "delete",
    'createtime': createtime, 'creator': creator}) AS s FROM websites GROUP BY siteid, dn
),
pay AS (SELECT uid, dn, CAST(sum(paymoney) AS DECIMAL(10,4)) AS paymoney FROM payments GROUP BY uid, dn),
vip AS (
  SELECT p.uid, p.dn, max(v.vip_level) AS vip_level, min(v.start_time) AS vip_start_time,
    max(v.end_time) AS vip_end_time, max(v.last_modify_time) AS vip_last_modify_time,
    max(v.next_level) AS vip_next_level,
    min({'vip_id': v.vip_id, 'max_free': v.max_free, 'min_free': v.min_free, 'operator': v.operator}) AS low
  FROM (SELECT DISTINCT uid, dn, vip_id FROM payments) p JOIN vips v ON v.vip_id = p.vip_id AND v.dn = p.dn
  GROUP BY p.uid, p.dn
),
profile AS (
  SELECT d.uid, d.m.ad_id AS ad_id, d.m.fullname AS fullname, d.m.iconurl AS iconurl,
    d.m.lastlogin AS lastlogin, d.m.mailaddr AS mailaddr, d.m.memberlevel AS memberlevel, d.m.phone AS phone,
    d.m.qq AS qq, d.m.register AS register, d.m.regupdatetime AS regupdatetime, d.m.unitname AS unitname,
    d.m.userip AS userip, d.m.zipcode AS zipcode,
    e.r.appkey AS appkey, e.r.appregurl AS appregurl, e.r.bdp_uuid AS bdp_uuid,
    e.r.reg_createtime AS reg_createtime, e.r.isranreg AS isranreg, e.r.regsource AS regsource,
    e.r.regsourcename AS regsourcename, ad.adname AS adname,
    site.siteid AS siteid, site.s.sitename AS sitename, site.s.siteurl AS siteurl,
    site.s."delete" AS site_delete, site.s.createtime AS site_createtime, site.s.creator AS site_creator,
    vip.low.vip_id AS vip_id, vip.vip_level, vip.vip_start_time, vip.vip_end_time, vip.vip_last_modify_time,
    vip.low.max_free AS vip_max_free, vip.low.min_free AS vip_min_free, vip.vip_next_level,
    vip.low.operator AS vip_operator, pay.paymoney, d.m.dt AS dt, d.dn
  FROM day_members d
  LEFT JOIN earliest e ON e.uid = d.uid AND e.dn = d.dn
  LEFT JOIN ad ON ad.adid = d.m.ad_id AND ad.dn = d.dn
  LEFT JOIN site ON site.siteid = e.r.websiteid AND site.dn = d.dn
  LEFT JOIN pay ON pay.uid = d.uid AND pay.dn = d.dn
  LEFT JOIN vip ON vip.uid = d.uid AND vip.dn = d.dn
)"""

MEMBER_PROFILE_SQL = f"WITH {_PROFILE_CTES}\nSELECT * FROM profile"

MEMBER_COUNT_REPORTS_SQL = f"""WITH {_PROFILE_CTES},
stacked AS (
  SELECT 'appregurl' AS report, appregurl AS value, dt, dn FROM profile
  UNION ALL SELECT 'sitename', sitename, dt, dn FROM profile
  UNION ALL SELECT 'regsourcename', regsourcename, dt, dn FROM profile
  UNION ALL SELECT 'adname', adname, dt, dn FROM profile
  UNION ALL SELECT 'memberlevel', memberlevel, dt, dn FROM profile
  UNION ALL SELECT 'vip_level', vip_level, dt, dn FROM profile
)
SELECT report, value, dt, dn, count(*) AS uid_count FROM stacked GROUP BY report, value, dt, dn
"""

TOP_PAYING_MEMBERS_SQL = f"""WITH {_PROFILE_CTES}
SELECT uid, memberlevel, register, appregurl, regsourcename, adname, sitename, vip_level, paymoney,
  CAST(rownum AS INTEGER) AS rownum, dt, dn FROM (
  SELECT *, row_number() OVER (PARTITION BY sitename, memberlevel
                               ORDER BY paymoney DESC NULLS LAST, uid, dn) AS rownum FROM profile)
WHERE rownum <= 3
"""

MEMBER_PAYMENT_HISTORY_SQL = f"""WITH {_MEMBER_CTES},
the_day AS (SELECT max(dt) AS dt FROM payments WHERE regexp_full_match(dt, '[0-9]{{8}}')),
levels AS (SELECT vip_id, dn, max(vip_level) AS vip_level FROM vips GROUP BY vip_id, dn),
daily AS (
  SELECT p.uid, p.dn, p.dt, sum(p.paymoney) AS day_paymoney, max(l.vip_level) AS vip_level
  FROM payments p JOIN levels l ON l.vip_id = p.vip_id AND l.dn = p.dn
  WHERE p.dt <= (SELECT dt FROM the_day) AND regexp_full_match(p.dt, '[0-9]{{8}}')
    AND try_strptime(p.dt, '%Y%m%d') IS NOT NULL
  GROUP BY p.uid, p.dn, p.dt
)
SELECT uid, dn,
  CAST(sum(day_paymoney) OVER (PARTITION BY uid, dn ORDER BY dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(10,4))
    AS paymoney,
  vip_level, CAST(strptime(dt, '%Y%m%d') AS DATE) AS start_time,
  coalesce(lead(CAST(strptime(dt, '%Y%m%d') AS DATE)) OVER (PARTITION BY uid, dn ORDER BY dt),
           DATE '9999-12-31') AS end_time
FROM daily
"""

MEMBER_PAYMENT_COGROUP_SQL = f"""WITH {_MEMBER_CTES},
p AS (SELECT uid, list_sort(list(paymoney) FILTER (WHERE paymoney IS NOT NULL)) AS paymoneys
      FROM payments GROUP BY uid),
r AS (SELECT uid, list_sort(list(regsourcename)) AS regsources FROM regs GROUP BY uid)
SELECT coalesce(p.uid, r.uid) AS uid,
  coalesce(p.paymoneys, CAST([] AS DECIMAL(10,4)[])) AS paymoneys,
  coalesce(r.regsources, CAST([] AS VARCHAR[])) AS regsources
FROM p FULL OUTER JOIN r ON p.uid = r.uid
"""

DISTINCT_FEED_LINES_SQL = "SELECT DISTINCT feed, line FROM member_feed"

SUM_OF_DAILY_MAX_PAYMENT_SQL = f"""WITH {_MEMBER_CTES},
daily AS (SELECT dn, dt, max(paymoney) AS top FROM payments WHERE paymoney IS NOT NULL GROUP BY dn, dt)
SELECT dn, CAST(sum(top) AS DECIMAL(20,4)) AS total FROM daily GROUP BY dn
"""

PAYMENT_TOTALS_FOR_DAYS_SQL = f"""WITH {_MEMBER_CTES},
days AS (SELECT DISTINCT dt FROM payments WHERE try_strptime(dt, '%Y%m%d') IS NOT NULL AND length(dt) = 8 ORDER BY dt DESC LIMIT 3)
SELECT dt, CAST(sum(paymoney) AS DECIMAL(20,4)) AS total, count(*) AS payments
FROM payments WHERE dt IN (SELECT dt FROM days) GROUP BY dt
"""

REGISTRATION_SOURCE_MAP_SQL = f"""WITH {_MEMBER_CTES},
counts AS (SELECT dn, regsourcename, count(*) AS n FROM regs GROUP BY dn, regsourcename)
SELECT dn, map_from_entries(list({{'k': regsourcename, 'v': n}})) AS source_counts FROM counts GROUP BY dn
"""

MEMBER_COHORT_REVENUE_SQL = f"""WITH
regs AS (SELECT uid, dn, min(try_strptime(dt, '%Y%m%d'))::DATE AS cohort FROM ({fd.feed_accepted_sql(fd.REGISTRATION)})
         WHERE uid <> 0 AND regexp_full_match(dt, '[0-9]{{8}}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL GROUP BY ALL),
pays AS (SELECT uid, dn, try_strptime(dt, '%Y%m%d')::DATE AS day, paymoney FROM ({fd.feed_accepted_sql(fd.MEMBER_PAYMENT)})
         WHERE uid <> 0 AND regexp_full_match(dt, '[0-9]{{8}}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL),
sizes AS (SELECT cohort, dn, count(*) AS members FROM regs GROUP BY ALL)
SELECT cohort, dn, CAST(day - cohort AS INTEGER) AS age, any_value(members) AS members, count(DISTINCT uid) AS payers,
  CAST(sum(paymoney) AS DECIMAL(20,4)) AS paymoney
FROM pays JOIN regs USING (uid, dn) JOIN sizes USING (cohort, dn) WHERE day >= cohort GROUP BY cohort, dn, age
"""
