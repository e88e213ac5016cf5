"""Semicolon-delimited CSV: rendering, ordered parts and reading back.

Dialect: ``;`` between fields, ``"`` as quote.  A field is quoted when it
holds the delimiter, a quote, a line break or outer white space (no-break
space included) and when it is the empty string; a quote inside is doubled.
Null is an empty unquoted field.  Nothing is trimmed.  Decimals keep their
scale and dates print as ``YYYY-MM-DD``.

Lines are built with JVM string functions, so rendering stays in codegen; the
CSV reader of Spark reads the parts back with the same dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEP = ";"
QUOTE = '"'
# Outer white space in the Unicode sense, so that U+00A0 counts too.
_NEEDS_QUOTES = r'(?U)[;"\r\n]|^\s|\s$'


def csv_field(column: Column, data_type: T.DataType) -> Column:
    """One field of the dialect, as text."""
    if isinstance(data_type, T.StringType):
        quoted = F.concat(F.lit(QUOTE), F.replace(column, F.lit(QUOTE), F.lit(QUOTE * 2)),
                          F.lit(QUOTE))
        needs = (column == F.lit("")) | column.rlike(_NEEDS_QUOTES)
        text = F.when(needs, quoted).otherwise(column)
    elif isinstance(data_type, T.DateType):
        text = F.date_format(column, "yyyy-MM-dd")
    elif isinstance(data_type, T.TimestampType):
        text = F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_line(df: DataFrame, columns: list[str]) -> Column:
    """The CSV line of ``columns`` (no line terminator)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(SEP, *[csv_field(F.col(c), types[c]) for c in columns])


def csv_header(columns: list[str]) -> str:
    return SEP.join(columns)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV written in this dialect with the given schema."""
    return (spark.read.schema(schema)
            .option("sep", SEP).option("header", str(header).lower())
            .option("quote", QUOTE).option("escape", QUOTE)
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            # An unquoted empty field is null by itself; naming it here would make "" null too.
            .option("nullValue", "\u0001").option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .csv(path))


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add ``part_no`` (1-based in file-name order), ``line_in_part`` and ``row_no``.

    Each file is read whole by one task (multi-line parsing), so the rows of a
    file keep their order and get consecutive ids.  One row per file of
    statistics (first id, row count, name) gives every file its rank and the
    rows before it; that small table is broadcast back.
    """
    tagged = df.withColumn("_file", F.col("_metadata.file_path")) \
        .withColumn("_id", F.monotonically_increasing_id())
    files = tagged.groupBy("_file").agg(F.min("_id").alias("_first"),
                                        F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("_file")
    files = (files.withColumn("part_no", F.row_number().over(order).cast("int"))
             .withColumn("_before", F.coalesce(
                 F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    joined = tagged.join(F.broadcast(files.select("_file", "_first", "part_no", "_before")),
                         "_file")
    line = (F.col("_id") - F.col("_first") + 1).cast("long")
    return (joined.withColumn("line_in_part", line)
            .withColumn("row_no", (F.col("_before") + line).cast("long"))
            .drop("_file", "_id", "_first", "_before"))
