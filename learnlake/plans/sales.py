"""Course sales: every cart line of a day with its catalogue course and payment.

One course can hold a large share of all cart lines, so the cart-to-course
join is the skew point.  The catalogue follows the catalogue's size, not the
sales volume, so by default it is broadcast - after checking that the day's
slice is within ``broadcast_rows`` - which removes the skew altogether.  When
it is larger, the cart is salted instead.  The cart-to-payment join is on
the high-cardinality order id; with both tables stored bucketed by order id
it runs first and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.operators.joins import join_broadcast, join_salted, join_sort_merge, within_rows
from learnlake.sources import feeds as fd
from learnlake.sources.files import write_bucketed

STRATEGIES = ("auto", "shuffle", "broadcast", "salted", "bucketed")
DETAIL_COLUMNS = ["courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername",
                  "edusubjectid", "edusubjectname", "teacherid", "teachername", "coursemanager", "money",
                  "orderid", "cart_discount", "sellmoney", "cart_createtime", "pay_discount", "paymoney",
                  "pay_createtime", "dt", "dn"]


def ingest_sale_course(dim_feed: DataFrame) -> DataFrame:
    return fd.ingest(dim_feed, fd.SALE_COURSE)


def ingest_cart(sale_feed: DataFrame) -> DataFrame:
    return fd.ingest(sale_feed, fd.CART)


def ingest_course_payment(sale_feed: DataFrame) -> DataFrame:
    return fd.ingest(sale_feed, fd.COURSE_PAYMENT)


def sales_detail(courses: DataFrame, carts: DataFrame, payments: DataFrame, dt: str,
                 strategy: str = "auto", salts: int = 100, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Every cart row of ``dt`` with each matching course and payment row, if any.

    Matches are on (courseid, dt, dn) and (orderid, dt, dn); unmatched cart
    rows are kept once with NULL course or payment columns, and keep their
    own ``courseid``, ``orderid``, ``dt`` and ``dn``.  ``strategy`` picks the
    course join: ``shuffle`` (sort-merge), ``broadcast``, ``salted`` or
    ``auto`` (broadcast when the day's catalogue is within
    ``broadcast_rows``, else salted).  ``bucketed`` is ``auto`` after a merge
    join of ``carts`` and ``payments``, which needs no shuffle if both are
    bucketed tables.  All give the same rows.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    cart = (carts.where(F.col("dt") == dt)
            .select("courseid", "orderid", F.col("discount").alias("cart_discount"), "sellmoney",
                    F.col("createtime").alias("cart_createtime"), "dt", "dn"))
    course = (courses.where(F.col("dt") == dt)
              .select("courseid", "dt", "dn", "coursename", "status", "pointlistid", "majorid", "chapterid",
                      "chaptername", "edusubjectid", "edusubjectname", "teacherid", "teachername",
                      "coursemanager", "money"))
    pay = (payments.where(F.col("dt") == dt)
           .select("orderid", "dt", "dn", F.col("discount").alias("pay_discount"), "paymoney",
                   F.col("createtime").alias("pay_createtime")))
    keys = ["courseid", "dt", "dn"]
    pay_keys = ["orderid", "dt", "dn"]
    paid_first = strategy == "bucketed"
    if paid_first:
        cart = join_sort_merge(cart, pay, pay_keys, "left")
    if strategy in ("auto", "bucketed"):
        strategy = "broadcast" if within_rows(course, broadcast_rows) else "salted"
    if strategy == "broadcast":
        with_course = join_broadcast(cart, course, keys, "left")
    elif strategy == "salted":
        with_course = join_salted(cart, course, keys, "left", salts=salts)
    else:
        with_course = join_sort_merge(cart, course, keys, "left")
    detail = with_course if paid_first else with_course.join(pay, pay_keys, "left")
    return detail.select(*DETAIL_COLUMNS)


def store_orders(carts: DataFrame, payments: DataFrame, path: str, buckets: int = 10) -> tuple[DataFrame, DataFrame]:
    """Carts and payments as tables under ``path`` in equal buckets of the order id."""
    spark = carts.sparkSession
    return (spark.table(write_bucketed(carts, "order_carts", f"{path}/carts", buckets, "orderid")),
            spark.table(write_bucketed(payments, "order_payments", f"{path}/payments", buckets, "orderid")))


_ORDER = ["orderid", "dn"]


def order_settlement(carts: DataFrame, payments: DataFrame) -> DataFrame:
    """What was ordered and paid per (orderid, dn) over all days, and how the order stands.

    Rows that are alike count once.  ``state`` is ``unordered`` without a cart
    row, else ``unpaid``, ``paid`` or ``repeated`` by its number of payments.
    Amounts and times that are NULL are ignored.  Over tables from
    ``store_orders`` no row is shuffled.
    """
    def settle(rows: DataFrame, alike: list[str], count: str, money: str, time: str) -> DataFrame:
        return (rows.groupBy(*_ORDER, *alike).agg(F.lit(1).alias("one")).groupBy(*_ORDER)
                .agg(F.count("*").alias(count), F.sum(money).cast("decimal(20,4)").alias(money), F.min("createtime").alias(time)))
    ordered = settle(carts, ["courseid", "discount", "sellmoney", "createtime", "dt"], "courses", "sellmoney", "ordered_at")
    paid = settle(payments, ["discount", "paymoney", "createtime", "dt"], "payments", "paymoney", "paid_at")
    both = ordered.hint("merge").join(paid.hint("merge"), _ORDER, "full")
    state = (F.when(F.col("courses").isNull(), "unordered").when(F.col("payments").isNull(), "unpaid")
             .when(F.col("payments") == 1, "paid").otherwise("repeated"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return both.select(*_ORDER, zero("courses"), "sellmoney", "ordered_at", zero("payments"), "paymoney", "paid_at", state.alias("state"))


def course_sales_report(courses: DataFrame, carts: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, paid orders, turnover and rank by turnover of every course, day and site.

    Cart rows that are alike count once, and a payment of any day pays its
    order.  Turnover is that of paid orders.
    """
    alike = ["orderid", "dn", "courseid", "discount", "sellmoney", "createtime", "dt"]
    # Summed by order first, so that a course with most of the sales is small before it meets in one task.
    by_order = (carts.select(*alike).distinct().groupBy("courseid", "dt", "dn", "orderid").agg(F.sum("sellmoney").alias("sellmoney")))
    paid = payments.select(*_ORDER).distinct().withColumn("paid", F.lit(True))
    names = courses.groupBy("courseid", "dt", "dn").agg(F.min("coursename").alias("coursename"))
    report = (by_order.join(paid, _ORDER, "left").groupBy("courseid", "dt", "dn")
              .agg(F.count("*").alias("orders"), F.count("paid").alias("paid_orders"),
                   F.coalesce(F.sum(F.when(F.col("paid"), F.col("sellmoney"))), F.lit(0)).cast("decimal(20,4)").alias("turnover")))
    rank = F.rank().over(Window.partitionBy("dt", "dn").orderBy(F.desc("turnover")))
    return (report.join(names, ["courseid", "dt", "dn"], "left")
            .select("courseid", "coursename", "orders", "paid_orders", "turnover", rank.alias("rk"), "dt", "dn"))


_ORDERS_SQL = f"""cart AS (SELECT DISTINCT orderid, dn, courseid, discount, sellmoney, createtime, dt FROM ({fd.feed_accepted_sql(fd.CART)})),
pay AS (SELECT DISTINCT orderid, dn, discount, paymoney, createtime, dt FROM ({fd.feed_accepted_sql(fd.COURSE_PAYMENT)}))"""

ORDER_SETTLEMENT_SQL = f"""WITH {_ORDERS_SQL},
c AS (SELECT orderid, dn, count(*) AS courses, sum(sellmoney) AS sellmoney, min(createtime) AS ordered_at FROM cart GROUP BY ALL),
p AS (SELECT orderid, dn, count(*) AS payments, sum(paymoney) AS paymoney, min(createtime) AS paid_at FROM pay GROUP BY ALL)
SELECT orderid, dn, coalesce(courses, 0) AS courses, CAST(sellmoney AS DECIMAL(20,4)) AS sellmoney, ordered_at,
  coalesce(payments, 0) AS payments, CAST(paymoney AS DECIMAL(20,4)) AS paymoney, paid_at,
  CASE WHEN courses IS NULL THEN 'unordered' WHEN payments IS NULL THEN 'unpaid' WHEN payments = 1 THEN 'paid' ELSE 'repeated' END AS state
FROM c FULL JOIN p USING (orderid, dn)
"""

COURSE_SALES_REPORT_SQL = f"""WITH {_ORDERS_SQL},
names AS (SELECT courseid, dt, dn, min(coursename) AS coursename FROM ({fd.feed_accepted_sql(fd.SALE_COURSE)}) GROUP BY ALL),
marked AS (SELECT cart.*, EXISTS (SELECT 1 FROM pay WHERE pay.orderid = cart.orderid AND pay.dn = cart.dn) AS paid FROM cart),
report AS (SELECT courseid, dt, dn, count(DISTINCT orderid) AS orders, count(DISTINCT orderid) FILTER (paid) AS paid_orders,
  CAST(coalesce(sum(sellmoney) FILTER (paid), 0) AS DECIMAL(20,4)) AS turnover FROM marked GROUP BY ALL)
SELECT courseid, coursename, orders, paid_orders, turnover,
  CAST(rank() OVER (PARTITION BY dt, dn ORDER BY turnover DESC) AS INTEGER) AS rk, dt, dn
FROM report LEFT JOIN names USING (courseid, dt, dn)
"""

SALES_DETAIL_SQL = f"""WITH
course AS ({fd.feed_accepted_sql(fd.SALE_COURSE)}),
cart AS ({fd.feed_accepted_sql(fd.CART)}),
pay AS ({fd.feed_accepted_sql(fd.COURSE_PAYMENT)}),
the_day AS (SELECT max(dt) AS dt FROM cart WHERE regexp_full_match(dt, '[0-9]{{8}}'))
SELECT c.courseid, s.coursename, s.status, s.pointlistid, s.majorid, s.chapterid, s.chaptername, s.edusubjectid,
  s.edusubjectname, s.teacherid, s.teachername, s.coursemanager, s.money, c.orderid,
  c.discount AS cart_discount, c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount,
  p.paymoney, p.createtime AS pay_createtime, c.dt, c.dn
FROM cart c
LEFT JOIN course s ON s.courseid = c.courseid AND s.dt = c.dt AND s.dn = c.dn
LEFT JOIN pay p ON p.orderid = c.orderid AND p.dt = c.dt AND p.dn = c.dn
WHERE c.dt = (SELECT dt FROM the_day)
"""
