"""Order lines stored so that narrow ranges of dates or order keys lie in few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows
from ledgerline.session import scratch_dir
from ledgerline.sources.tables import read_table

# Each column is cut into two to this power parts with about equally many rows.
CURVE_BITS = 6
LEAST_FILES = 256
ROWS_PER_FILE = 2_000_000
KEY_RANGES = 80


def _value_by_part(number: Column, cuts: list[int], values: list[int]) -> Column:
    """The value for the part that ``number`` lies in: the first up to the first cut, and so on, also for null."""
    if not cuts:
        return F.lit(values[0])
    middle = len(cuts) // 2
    return (F.when(number > cuts[middle], _value_by_part(number, cuts[middle + 1:], values[middle + 1:]))
            .otherwise(_value_by_part(number, cuts[:middle], values[:middle + 1])))


def curve_place(rows: DataFrame, columns: list[str]) -> Column:
    """Where a row lies on a Z-order curve through the parts of ``columns``."""
    shares = [i / 2 ** CURVE_BITS for i in range(1, 2 ** CURVE_BITS)]
    numbers = {c: F.unix_date(c) if dict(rows.dtypes)[c] == "date" else F.col(c) for c in columns}
    cuts = rows.agg(*[F.percentile_approx(number, shares).alias(c) for c, number in numbers.items()]).first()
    place = F.lit(0)
    for k, (name, number) in enumerate(numbers.items()):
        # The bits of each part's number, with room for those of the other columns.
        spread = [sum((part >> bit & 1) << (bit * len(columns) + k) for bit in range(CURVE_BITS))
                  for part in range(2 ** CURVE_BITS)]
        place = place + _value_by_part(number, cuts[name] or [], spread)
    return place


def store_clustered(rows: DataFrame, columns: list[str], path: str, spread_by: str) -> DataFrame:
    """Write ``rows`` along the curve; rows at one place of it are spread over files by ``spread_by``."""
    files = max(LEAST_FILES, -(-rows.count() // ROWS_PER_FILE))
    rows.repartitionByRange(files, curve_place(rows, columns), F.col(spread_by)).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _month_ranges(lines: DataFrame) -> DataFrame:
    return (lines.groupBy(F.trunc("l_shipdate", "month").alias("first")).agg(F.count("*").alias("line_count"))
            .selectExpr("'l_shipdate' as column_name", "cast(row_number() over (order by first) as int) as range_no",
                        "cast(unix_date(first) as bigint) as first", "cast(unix_date(last_day(first)) as bigint) as last",
                        "line_count"))


def _key_ranges(lines: DataFrame) -> DataFrame:
    """The distinct keys in ascending order, cut into ranges whose lengths differ by one at most."""
    numbered = number_rows(lines.groupBy("l_orderkey").agg(F.count("*").alias("n")), [F.asc("l_orderkey")])
    length, longer = divmod(numbered.total(), KEY_RANGES)
    edge = longer * (length + 1)
    number = (F.when(F.col("row_no") <= edge, F.floor((F.col("row_no") - 1) / (length + 1)))
              .otherwise(longer + F.floor((F.col("row_no") - 1 - edge) / max(length, 1))))
    return numbered.df.groupBy((number + 1).cast("int").alias("range_no")).agg(
        F.min("l_orderkey").alias("first"), F.max("l_orderkey").alias("last"), F.sum("n").alias("line_count")).select(
        F.lit("l_orderkey").alias("column_name"), "range_no", "first", "last", "line_count")


def cluster_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Store the lines clustered by ship date and order key; return how many files each range needs."""
    lines = store_clustered(read_table(spark, root, "order_lines"), ["l_shipdate", "l_orderkey"],
                            scratch_dir(spark, "clustered-lines"), "l_linenumber")
    bounds = lines.groupBy(F.input_file_name().alias("file")).agg(*[
        F.struct(F.min(number).alias("low"), F.max(number).alias("high")).alias(name) for name, number in
        (("l_shipdate", F.unix_date("l_shipdate").cast("bigint")), ("l_orderkey", F.col("l_orderkey")))]).select(
        "file", F.expr("stack(2, 'l_shipdate', l_shipdate, 'l_orderkey', l_orderkey) as (column_name, held)"))
    # A few ranges meet one row per file.
    return (_month_ranges(lines).union(_key_ranges(lines)).join(bounds, "column_name")
            .groupBy("column_name", "range_no", "line_count").agg(
                F.count("*").alias("files"), F.count_if(F.expr("held.low <= last and held.high >= first")).alias("files_read"))
            .select("column_name", "range_no", "line_count", "files", "files_read"))
