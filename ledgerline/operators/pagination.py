"""Page layout of the revenue document: 26 rows on page 1, 30 after.

Page and line follow from the row number by arithmetic, so pagination needs
no shuffle.  Gathering a page's rows is a group of at most 30 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_PAGE_ROWS = 26
LATER_PAGE_ROWS = 30


def page_of(row_no: Column, first: int = FIRST_PAGE_ROWS, rest: int = LATER_PAGE_ROWS) -> Column:
    """Page number (1-based) of 1-based row ``row_no``."""
    later = F.lit(2) + F.floor((row_no - F.lit(first + 1)) / F.lit(rest))
    return F.when(row_no <= first, F.lit(1)).otherwise(later).cast("int")


def line_of(row_no: Column, first: int = FIRST_PAGE_ROWS, rest: int = LATER_PAGE_ROWS) -> Column:
    """Line number (1-based) on its page of 1-based row ``row_no``."""
    later = F.lit(1) + F.pmod(row_no - F.lit(first + 1), F.lit(rest))
    return F.when(row_no <= first, row_no).otherwise(later).cast("int")


def paginate(numbered: DataFrame, row_col: str = "row_no", first: int = FIRST_PAGE_ROWS,
             rest: int = LATER_PAGE_ROWS) -> DataFrame:
    """Add ``page_no`` and ``line_no``; the last page may be partial."""
    n = F.col(row_col)
    return numbered.withColumn("page_no", page_of(n, first, rest)) \
        .withColumn("line_no", line_of(n, first, rest))


def full_page_rows(total_rows: int, first: int = FIRST_PAGE_ROWS,
                   rest: int = LATER_PAGE_ROWS) -> int:
    """How many leading rows sit on full pages when there are ``total_rows``."""
    if total_rows < first:
        return 0
    return first + rest * ((total_rows - first) // rest)


def keep_full_pages(paged: DataFrame, total_rows: int, row_col: str = "row_no",
                    first: int = FIRST_PAGE_ROWS, rest: int = LATER_PAGE_ROWS) -> DataFrame:
    """Keep rows on full pages only, dropping a partial last page."""
    return paged.filter(F.col(row_col) <= F.lit(full_page_rows(total_rows, first, rest)))


def page_count(total_rows: int, first: int = FIRST_PAGE_ROWS, rest: int = LATER_PAGE_ROWS) -> int:
    """Pages needed for ``total_rows`` rows, the partial last page included."""
    if total_rows <= first:
        return 1 if total_rows > 0 else 0
    return 1 + -(-(total_rows - first) // rest)


def assemble_pages(paged: DataFrame, cells: list[str]) -> DataFrame:
    """One row per page: ``page_no``, ``row_count`` and ``lines`` in line order.

    ``lines`` is an array of ``struct(line_no, *cells)`` sorted by line.
    """
    line = F.struct(F.col("line_no"), *[F.col(c) for c in cells])
    return (paged.groupBy("page_no")
            .agg(F.count(F.lit(1)).cast("int").alias("row_count"),
                 F.array_sort(F.collect_list(line)).alias("lines")))
