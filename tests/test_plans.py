"""Plan shapes the reports rely on at scale, read from ``explain()``."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from conftest import scale_dir
from ledgerline.operators.relational import revenue_sort_keys
from ledgerline.plans import priority, revenue


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@contextlib.contextmanager
def _confs(spark, values: dict[str, str]):
    old = {k: spark.conf.get(k) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_revenue_scans_are_pruned_and_filtered(spark):
    plan = _plan(revenue.order_revenue(spark, scale_dir("sf0.01"), before="1994-07-01"))
    assert "EqualTo(c_mktsegment,BUILDING)" in plan
    assert "LessThan(o_orderdate,1994-07-01)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<c_custkey:bigint,c_mktsegment:string>" in schemas
    assert "struct<o_orderkey:bigint,o_custkey:bigint,o_orderdate:date>" in schemas
    assert ("struct<l_orderkey:bigint,l_extendedprice:decimal(15,2),l_discount:decimal(15,2)>"
            in schemas)


def test_lines_are_summed_map_side_before_the_shuffle(spark):
    plan = _plan(revenue.order_revenue(spark, scale_dir("sf0.01")))
    assert re.search(r"partial_sum\(\(l_extendedprice", plan)


# Shuffle joins and a low scan-size threshold stand in for large tables.
LARGE_TABLES = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1"}


@pytest.fixture(scope="module")
def large_orders(spark, tmp_path_factory):
    """Tables with more orders than Spark builds a runtime filter from by default (10 MB)."""
    root = tmp_path_factory.mktemp("large-orders")
    for name in ["buyers", "order_lines"]:
        (root / f"{name}.parquet").symlink_to(f"{scale_dir('sf0.01')}/{name}.parquet")
    path = str(root / "purchase_orders.parquet")
    stored = spark.read.parquet(f"{scale_dir('sf0.01')}/purchase_orders.parquet")
    made = {"o_orderkey": "id", "o_custkey": "xxhash64(id)", "o_orderdate": "date_add(date'1992-01-01', int(id % 2400))"}
    spark.range(2_000_000).selectExpr(*[
        f"cast({made.get(f.name, 'null')} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in stored.schema]).write.parquet(path)
    assert sum(f.stat().st_size for f in (root / "purchase_orders.parquet").iterdir()) > 10 << 20
    return str(root)


@pytest.mark.parametrize("query", [
    lambda spark, root: priority.late_priority_counts(spark, root),
    lambda spark, root: revenue.order_revenue(spark, root, before="1994-07-01"),
])
def test_lines_are_pruned_by_the_selected_orders_at_scale(spark, large_orders, query):
    with _confs(spark, LARGE_TABLES):
        plan = _plan(query(spark, large_orders), "extended")
    assert re.search(r"might_contain\([^\n]*xxhash64\(l_orderkey", plan)


def _single_partition_inputs(plan: str) -> list[str]:
    """The ``Input`` line of every exchange into one partition in a formatted plan."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [re.search(r"Input \[\d+\]: (.*)", b).group(1)
            for b in blocks if "Arguments: SinglePartition" in b]


@pytest.mark.parametrize("query", [revenue.number_revenue_rows, revenue.paginate_revenue_rows])
def test_numbering_moves_only_partition_counts_to_one_task(spark, query):
    plan = _plan(query(spark, scale_dir("sf0.01")))
    assert "Scan ExistingRDD" in plan  # the checkpointed, range-partitioned rows
    for columns in _single_partition_inputs(plan):
        # Only the per-partition counts (one row per partition) meet in one task.
        assert re.fullmatch(r"\[_part#\d+, _n#\d+L\]", columns), columns


def test_sorted_report_uses_a_range_shuffle(spark):
    df = revenue.order_revenue(spark, scale_dir("sf0.01")).orderBy(*revenue_sort_keys())
    plan = _plan(df)
    assert "rangepartitioning(revenue" in plan
    assert "SinglePartition" not in plan
