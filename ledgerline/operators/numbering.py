"""Global row numbers in sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort keys and sorted within each
partition, so partition ``p`` holds a contiguous run of positions.  The sorted
rows are written as a reliable checkpoint: both the row count per partition and
the numbering then read the same partitions, even after a lost executor
recomputes part of the plan.  The per-partition counts (one row per partition, a bound fixed by the
partition count) are turned into running offsets and broadcast back.

The output stays range-partitioned and sorted, which the ordered writers use:
each task's rows form one contiguous block of row numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpointed

# monotonically_increasing_id() puts the partition index above bit 33 and the
# record's place within the partition below it.
_PART_SHIFT = 33


@dataclass
class Numbered:
    """Rows with a 1-based ``row_no`` plus the per-partition counts."""

    df: DataFrame
    counts: DataFrame  # _part, _n, _offset: one row per non-empty partition

    def total(self) -> int:
        """Number of rows (from the small counts table)."""
        row = self.counts.agg(F.sum("_n").alias("n")).first()
        return int(row["n"] or 0)


def ordered(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` sorted across its partitions, as a reliable checkpoint that ``number_ordered`` takes.

    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return checkpointed(df.repartitionByRange(partitions, *order).sortWithinPartitions(*order))


def number_ordered(rows: DataFrame, row_col: str = "row_no") -> Numbered:
    """Number the rows of an ``ordered`` frame, or those that a filter leaves of it, from 1.

    Several filters of one ordered frame can be numbered without another sort.
    """
    tagged = (rows.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    local_pos = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _PART_SHIFT)
    numbered = (tagged.join(F.broadcast(counts.select("_part", "_offset")), "_part")
                .withColumn(row_col, (F.col("_offset") + local_pos + 1).cast("long"))
                .drop("_pos", "_offset"))
    return Numbered(numbered, counts)


def number_rows(df: DataFrame, order: list[Column], row_col: str = "row_no",
                partitions: int | None = None) -> Numbered:
    """Number ``df`` 1..N in ``order``; ``order`` must be a total order."""
    return number_ordered(ordered(df, order, partitions), row_col)
