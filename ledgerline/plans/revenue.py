"""Revenue per order: the shared core of the CSV, workbook and document reports.

Revenue is the discounted line price summed per order for the customers of one
market segment.  The three report variants differ only in an order-date
cutoff, so each is a filter on one shared result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.display import format_date, format_key, trim_decimal
from ledgerline.functions.money import discounted_price
from ledgerline.operators import numbering, pagination
from ledgerline.operators.relational import (
    agg_order_revenue,
    filter_orders_before,
    filter_segment,
    join_customer_orders,
    join_order_lines,
    line_revenue_per_order,
    revenue_sort_keys,
)
from ledgerline.plans import inputs

DEFAULT_SEGMENT = "BUILDING"
XLSX_CUTOFF = dt.date(1993, 6, 1)
PDF_CUTOFF = dt.date(1994, 7, 1)


def segment_orders(buyers: DataFrame, orders: DataFrame,
                   segment: str = DEFAULT_SEGMENT) -> DataFrame:
    """Orders placed by customers of ``segment`` (exact match)."""
    return join_customer_orders(filter_segment(buyers, segment), orders)


def order_revenue_of(buyers: DataFrame, orders: DataFrame, lines: DataFrame,
                     segment: str = DEFAULT_SEGMENT,
                     before: dt.date | str | None = None) -> DataFrame:
    """``(order_id, order_date, revenue)`` for one segment, optionally before a cutoff."""
    selected = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    if before is not None:
        selected = filter_orders_before(selected, before)
    return agg_order_revenue(segment_orders(buyers, selected, segment), lines)


def order_revenue(spark: SparkSession, root: str, segment: str = DEFAULT_SEGMENT,
                  before: dt.date | str | None = None) -> DataFrame:
    """Revenue per order of ``segment`` customers, unsorted."""
    return order_revenue_of(inputs.buyers(spark, root), inputs.orders(spark, root),
                            inputs.lines(spark, root), segment, before)


def numbered_revenue(spark: SparkSession, root: str, segment: str = DEFAULT_SEGMENT,
                     before: dt.date | str | None = None) -> numbering.Numbered:
    """Revenue rows numbered 1..N in report order (see ``revenue_sort_keys``)."""
    return numbering.number_rows(order_revenue(spark, root, segment, before),
                                 revenue_sort_keys())


def paginated_revenue(spark: SparkSession, root: str, before: dt.date | str | None = PDF_CUTOFF,
                      segment: str = DEFAULT_SEGMENT) -> numbering.Numbered:
    """Document rows with ``row_no``, ``page_no`` and ``line_no``."""
    numbered = numbered_revenue(spark, root, segment, before)
    return numbering.Numbered(pagination.paginate(numbered.df), numbered.counts)


def display_rows(df: DataFrame) -> DataFrame:
    """Add the text cells ``order_id_text``, ``order_date_text`` and ``revenue_text``."""
    return (df.withColumn("order_id_text", format_key("order_id"))
            .withColumn("order_date_text", format_date("order_date"))
            .withColumn("revenue_text", trim_decimal("revenue")))


def revenue_by_segment_of(buyers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per order for every non-null stored segment value in one job."""
    customers = buyers.filter(F.col("c_mktsegment").isNotNull()) \
        .select("c_custkey", "c_mktsegment")
    placed = orders.select("o_orderkey", "o_custkey", "o_orderdate") \
        .join(customers, F.col("o_custkey") == F.col("c_custkey"), "inner")
    per_order = line_revenue_per_order(lines.select("l_orderkey", "l_extendedprice", "l_discount"))
    return (placed.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"), "inner")
            .select("c_mktsegment", F.col("o_orderkey").alias("order_id"),
                    F.col("o_orderdate").alias("order_date"), "revenue"))


# --- queries over the tables under ``root`` -------------------------------------------


def building_customers(spark: SparkSession, root: str,
                       segment: str = DEFAULT_SEGMENT) -> DataFrame:
    """Customers whose segment is exactly ``segment``."""
    return filter_segment(inputs.buyers(spark, root), segment).select("c_custkey", "c_mktsegment")


def building_customer_orders(spark: SparkSession, root: str,
                             segment: str = DEFAULT_SEGMENT) -> DataFrame:
    """Orders placed by ``segment`` customers."""
    orders = inputs.orders(spark, root).select("o_orderkey", "o_custkey", "o_orderdate",
                                               "o_shippriority")
    return segment_orders(inputs.buyers(spark, root), orders, segment)


def building_order_lines(spark: SparkSession, root: str,
                         segment: str = DEFAULT_SEGMENT) -> DataFrame:
    """Every stored line of ``segment`` customers' orders, with date and ship priority."""
    placed = building_customer_orders(spark, root, segment)
    lines = inputs.lines(spark, root, ["l_orderkey", "l_linenumber", "l_extendedprice",
                                       "l_discount"])
    return join_order_lines(placed, lines).select(
        "l_orderkey", "l_linenumber", "o_orderdate", "o_shippriority",
        "l_extendedprice", "l_discount")


def order_revenue_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order of BUILDING customers over all dates, unsorted."""
    return order_revenue(spark, root)


def line_discounted_price(spark: SparkSession, root: str) -> DataFrame:
    """Discounted price of every stored line."""
    lines = inputs.lines(spark, root, ["l_orderkey", "l_linenumber", "l_extendedprice",
                                       "l_discount"])
    return lines.select("l_orderkey", "l_linenumber", discounted_price().alias("net_price"))


def orders_before_cutoff(spark: SparkSession, root: str,
                         cutoff: dt.date | str = PDF_CUTOFF) -> DataFrame:
    """Orders placed strictly before ``cutoff``."""
    orders = inputs.orders(spark, root, ["o_orderkey", "o_orderdate"])
    return filter_orders_before(orders, cutoff)


def number_revenue_rows(spark: SparkSession, root: str) -> DataFrame:
    """All-dates revenue rows with their 1-based position in report order."""
    return numbered_revenue(spark, root).df.select("order_id", "order_date", "revenue", "row_no")


def paginate_revenue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Document rows (before the document cutoff) with page and line."""
    return paginated_revenue(spark, root).df.select("order_id", "row_no", "page_no", "line_no")


def full_revenue_pages(spark: SparkSession, root: str) -> DataFrame:
    """Document rows on full pages only, as a document that drops its partial page."""
    paged = paginated_revenue(spark, root)
    kept = pagination.keep_full_pages(paged.df, paged.total())
    return kept.select("order_id", "row_no", "page_no", "line_no")


def revenue_display_rows(spark: SparkSession, root: str) -> DataFrame:
    """Document rows as display text, keyed by the numeric order key."""
    rows = display_rows(order_revenue(spark, root, before=PDF_CUTOFF))
    return rows.select(F.col("order_id").alias("key_id"),
                       F.col("order_id_text").alias("order_id"),
                       F.col("order_date_text").alias("order_date"),
                       F.col("revenue_text").alias("revenue"))


def revenue_pages(spark: SparkSession, root: str) -> DataFrame:
    """Display rows gathered into one ordered list per page."""
    paged = display_rows(paginated_revenue(spark, root).df)
    cells = paged.select("page_no", "line_no",
                         F.col("order_id_text").alias("order_id"),
                         F.col("order_date_text").alias("order_date"),
                         F.col("revenue_text").alias("revenue"))
    return pagination.assemble_pages(cells, ["order_id", "order_date", "revenue"])


def revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order for every stored segment value at once."""
    return revenue_by_segment_of(inputs.buyers(spark, root), inputs.orders(spark, root),
                                 inputs.lines(spark, root))


def segment_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders with lines and total revenue per stored segment value."""
    return (revenue_by_segment(spark, root).groupBy("c_mktsegment")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("revenue").alias("revenue")))


def order_revenue_quantiles_approx(spark: SparkSession, root: str,
                                   probabilities: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99),
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-order revenue (rank error about N / accuracy)."""
    revenue = order_revenue(spark, root).filter(F.col("revenue").isNotNull())
    quantiles = revenue.agg(
        F.percentile_approx("revenue", list(probabilities), accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    zipped = quantiles.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q"))).alias("z"))
    return zipped.select(F.col("z.p").cast("double").alias("p"),
                         F.col("z.q").cast("decimal(38,4)").alias("revenue"))


def revenue_report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row count, total revenue and leading order of each revenue report variant.

    The catalog's revenue variants are all evaluated in one aggregation over
    one shared per-order result: each variant is a conditional aggregate.
    """
    cat = inputs.catalog(spark, root).filter(F.col("report_name") == "order_revenue")
    variants = [(r["report_type"], r["market_segment"], r["order_date_from"],
                 r["order_date_before"]) for r in cat.collect()]
    segments = sorted({v[1] for v in variants if v[1] is not None})
    base = revenue_by_segment(spark, root).filter(F.col("c_mktsegment").isin(segments))
    # Leading order: revenue descending, then date, then key, nulls last.
    lead = F.struct(F.col("revenue").isNull(), -F.col("revenue"),
                    F.col("order_date").isNull(), F.col("order_date"), F.col("order_id"))
    aggs, names = [], []
    for i, (rtype, segment, start, before) in enumerate(variants):
        cond = F.col("c_mktsegment") == F.lit(segment) if segment is not None else F.lit(False)
        if start is not None:
            cond = cond & (F.col("order_date") >= F.lit(start))
        if before is not None:
            cond = cond & (F.col("order_date") < F.lit(before))
        cond = F.coalesce(cond, F.lit(False))
        aggs += [F.count(F.when(cond, F.lit(1))).alias(f"n{i}"),
                 F.sum(F.when(cond, F.col("revenue"))).alias(f"t{i}"),
                 F.min_by(F.when(cond, F.col("order_id")), F.when(cond, lead)).alias(f"f{i}")]
        names.append(rtype)
    if not variants:
        schema = "report_type string, row_count bigint, total_revenue decimal(38,4), " \
                 "first_order_id bigint"
        return spark.createDataFrame([], schema)
    totals = base.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("report_type"),
                              F.col(f"n{i}").cast("bigint").alias("row_count"),
                              F.col(f"t{i}").cast("decimal(38,4)").alias("total_revenue"),
                              F.col(f"f{i}").cast("bigint").alias("first_order_id"))
                     for i, name in enumerate(names)])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


# --- reference SQL (DuckDB dialect) for testing the queries above ----------------------

_BUILDING_REVENUE = """
    SELECT l.l_orderkey AS order_id, o.o_orderdate AS order_date,
           CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS revenue
    FROM buyers c
    JOIN purchase_orders o ON c.c_custkey = o.o_custkey
    JOIN order_lines l ON l.l_orderkey = o.o_orderkey
    WHERE c.c_mktsegment = 'BUILDING' {date_filter}
    GROUP BY l.l_orderkey, o.o_orderdate, o.o_shippriority
"""

NUMBERED_TEMPLATE = """
    SELECT order_id, order_date, revenue,
           row_number() OVER (ORDER BY revenue DESC NULLS LAST, order_date ASC NULLS LAST,
                                       order_id ASC NULLS LAST) AS row_no
    FROM ({base})
"""

_PAGED = """
    SELECT *,
           CAST(CASE WHEN row_no <= 26 THEN 1 ELSE 2 + (row_no - 27) // 30 END AS INTEGER) AS page_no,
           CAST(CASE WHEN row_no <= 26 THEN row_no ELSE 1 + (row_no - 27) % 30 END AS INTEGER)
               AS line_no
    FROM ({numbered})
"""

TRIMMED_DECIMAL_TEMPLATE = ("coalesce(CASE WHEN CAST({c} AS VARCHAR) LIKE '%.%' THEN "
            "regexp_replace(regexp_replace(CAST({c} AS VARCHAR), '0+$', ''), '\\.$', '') "
            "ELSE CAST({c} AS VARCHAR) END, '')")

ORDER_REVENUE_SQL = _BUILDING_REVENUE.format(date_filter="")
DOCUMENT_REVENUE_SQL = _BUILDING_REVENUE.format(
    date_filter="AND o.o_orderdate < DATE '1994-07-01'")
WORKBOOK_REVENUE_SQL = _BUILDING_REVENUE.format(
    date_filter="AND o.o_orderdate < DATE '1993-06-01'")
NUMBERED_REVENUE_SQL = NUMBERED_TEMPLATE.format(base=ORDER_REVENUE_SQL)
NUMBERED_DOCUMENT_REVENUE_SQL = NUMBERED_TEMPLATE.format(base=DOCUMENT_REVENUE_SQL)
PAGED_DOCUMENT_REVENUE_SQL = _PAGED.format(numbered=NUMBERED_DOCUMENT_REVENUE_SQL)

BUILDING_CUSTOMERS_SQL = """
    SELECT c_custkey, c_mktsegment FROM buyers WHERE c_mktsegment = 'BUILDING'
"""

BUILDING_CUSTOMER_ORDERS_SQL = """
    SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_shippriority
    FROM buyers c JOIN purchase_orders o ON c.c_custkey = o.o_custkey
    WHERE c.c_mktsegment = 'BUILDING'
"""

BUILDING_ORDER_LINES_SQL = """
    SELECT l.l_orderkey, l.l_linenumber, o.o_orderdate, o.o_shippriority,
           l.l_extendedprice, l.l_discount
    FROM buyers c
    JOIN purchase_orders o ON c.c_custkey = o.o_custkey
    JOIN order_lines l ON l.l_orderkey = o.o_orderkey
    WHERE c.c_mktsegment = 'BUILDING'
"""

LINE_DISCOUNTED_PRICE_SQL = """
    SELECT l_orderkey, l_linenumber,
           CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4)) AS net_price
    FROM order_lines
"""

ORDERS_BEFORE_CUTOFF_SQL = """
    SELECT o_orderkey, o_orderdate FROM purchase_orders WHERE o_orderdate < DATE '1994-07-01'
"""

NUMBER_REVENUE_ROWS_SQL = NUMBERED_REVENUE_SQL

PAGINATE_REVENUE_ROWS_SQL = f"""
    SELECT order_id, row_no, page_no, line_no FROM ({PAGED_DOCUMENT_REVENUE_SQL})
"""

FULL_REVENUE_PAGES_SQL = f"""
    SELECT order_id, row_no, page_no, line_no
    FROM (SELECT *, count(*) OVER (PARTITION BY page_no) AS on_page
          FROM ({PAGED_DOCUMENT_REVENUE_SQL}))
    WHERE on_page = CASE WHEN page_no = 1 THEN 26 ELSE 30 END
"""

REVENUE_DISPLAY_ROWS_SQL = f"""
    SELECT order_id AS key_id, CAST(order_id AS VARCHAR) AS order_id,
           coalesce(strftime(order_date, '%Y-%m-%d'), '') AS order_date,
           {TRIMMED_DECIMAL_TEMPLATE.format(c="revenue")} AS revenue
    FROM ({DOCUMENT_REVENUE_SQL})
"""

REVENUE_PAGES_SQL = f"""
    SELECT page_no, CAST(count(*) AS INTEGER) AS row_count,
           list(struct_pack(line_no := line_no,
                            order_id := CAST(order_id AS VARCHAR),
                            order_date := coalesce(strftime(order_date, '%Y-%m-%d'), ''),
                            revenue := {TRIMMED_DECIMAL_TEMPLATE.format(c="revenue")}) ORDER BY line_no) AS lines
    FROM ({PAGED_DOCUMENT_REVENUE_SQL})
    GROUP BY page_no
"""

_REVENUE_BY_SEGMENT = """
    SELECT c.c_mktsegment, l.l_orderkey AS order_id, o.o_orderdate AS order_date,
           CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS revenue
    FROM buyers c
    JOIN purchase_orders o ON c.c_custkey = o.o_custkey
    JOIN order_lines l ON l.l_orderkey = o.o_orderkey
    WHERE c.c_mktsegment IS NOT NULL
    GROUP BY c.c_mktsegment, l.l_orderkey, o.o_orderdate, o.o_shippriority
"""

REVENUE_BY_SEGMENT_SQL = _REVENUE_BY_SEGMENT

SEGMENT_REVENUE_TOTALS_SQL = f"""
    SELECT c_mktsegment, count(*) AS order_count,
           CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
    FROM ({_REVENUE_BY_SEGMENT}) GROUP BY c_mktsegment
"""

REVENUE_REPORT_TOTALS_SQL = f"""
    WITH r AS ({_REVENUE_BY_SEGMENT}),
    v AS (SELECT report_type, market_segment, order_date_from, order_date_before
          FROM report_catalog WHERE report_name = 'order_revenue'),
    kept AS (
        SELECT v.report_type, r.*
        FROM v JOIN r ON r.c_mktsegment = v.market_segment
             AND (v.order_date_from IS NULL OR r.order_date >= v.order_date_from)
             AND (v.order_date_before IS NULL OR r.order_date < v.order_date_before)),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY report_type
            ORDER BY revenue DESC NULLS LAST, order_date ASC NULLS LAST, order_id) AS rn
        FROM kept)
    SELECT v.report_type,
           CAST(count(k.order_id) AS BIGINT) AS row_count,
           CAST(sum(k.revenue) AS DECIMAL(38,4)) AS total_revenue,
           max(CASE WHEN k.rn = 1 THEN k.order_id END) AS first_order_id
    FROM v LEFT JOIN ranked k ON k.report_type = v.report_type
    GROUP BY v.report_type
"""
