"""Approximate figures within their error bounds, and the revenue document's layout."""

from __future__ import annotations

import bisect

import pytest

from conftest import duck_for, scale_dir
from ledgerline.plans import priority, reports, revenue
from ledgerline.sinks import pdf

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_quantiles_within_rank_bound(spark, scale):
    root = scale_dir(scale)
    exact = sorted(r[0] for r in duck_for(root).execute(
        f"SELECT revenue FROM ({revenue.ORDER_REVENUE_SQL}) WHERE revenue IS NOT NULL").fetchall())
    n = len(exact)
    got = revenue.order_revenue_quantiles_approx(spark, root).collect()
    assert [r["p"] for r in got] == [0.01, 0.25, 0.5, 0.75, 0.99]
    for row in got:
        lo = bisect.bisect_left(exact, row["revenue"]) + 1
        hi = bisect.bisect_right(exact, row["revenue"])
        assert lo <= hi, f"{row['revenue']} is not an input value"
        target = row["p"] * n
        nearest = min(max(target, lo), hi)
        assert abs(nearest - target) <= 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_late_orders_per_priority_within_five_percent(spark, scale):
    root = scale_dir(scale)
    exact = dict(duck_for(root).execute(
        f"SELECT o_orderpriority, count(DISTINCT o_orderkey) "
        f"FROM ({priority.ORDERS_WITH_LATE_LINE_SQL}) GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in priority.late_orders_per_priority_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for key, count in exact.items():
        assert abs(got[key] - count) <= 0.05 * count


def test_document_layout(spark):
    items = reports.report_revenue_pdf_layout(spark, scale_dir("sf0.01")).collect()
    layout = pdf.DEFAULT_LAYOUT
    pages = sorted({r["page_no"] for r in items})
    assert len(pages) > 1
    by_role = {}
    for r in items:
        by_role.setdefault(r["element"], []).append(r)

    titles = by_role["title"]
    assert [(t["page_no"], t["text"], t["font_size"]) for t in titles] == [
        (1, layout.title, layout.title_size)]
    assert titles[0]["x"] == pytest.approx(layout.margin_x)
    assert titles[0]["top"] == pytest.approx(layout.title_y)

    subtitles = by_role["subtitle"]
    assert all(s["page_no"] == 1 for s in subtitles)
    assert [s["top"] for s in subtitles] == pytest.approx(layout.subtitle_ys())

    footers = by_role["footer"]
    assert sorted(f["page_no"] for f in footers) == pages
    for f in footers:
        assert f["text"] == layout.footer
        assert f["font_size"] == layout.footer_size
        assert f["top"] == pytest.approx(layout.footer_y)
        assert f["gray"] == pytest.approx(layout.footer_gray, abs=0.01)

    headings = by_role["heading"]
    for page in pages:
        on_page = sorted((h for h in headings if h["page_no"] == page), key=lambda h: h["x"])
        assert [h["text"] for h in on_page] == list(layout.headings)

    for cell in by_role["cell"]:
        assert cell["font_size"] == layout.body_size
        assert cell["gray"] == 0
        column = int((cell["x"] - layout.margin_x) // layout.column_width)
        assert 0 <= column < len(layout.headings)
