"""Request streams: against DuckDB and a brute-force decoder, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck_for, scale_dir, spark_rows
from ledgerline.plans import inputs, request_streams
from ledgerline.sinks import storage
from ledgerline.sources.schemas import REPORT_REQUESTS
from ledgerline.streaming import serve, source, state, stats
from test_requests import python_decode

SCALES = ["sf0.001", "odd"]


def _requests(root: str) -> list[dict]:
    return pq.read_table(os.path.join(root, "report_requests.parquet")).to_pylist()


def _catalog_types(root: str) -> set[str]:
    return set(pq.read_table(os.path.join(root, "report_catalog.parquet"))
               .column("report_type").to_pylist())


def _outcome(row: dict, types: set[str]) -> str:
    _, type_, malformed = python_decode(row["body"])
    if malformed:
        return "malformed"
    return type_ if type_ in types else "invalid_type"


def _expected_outcomes(root: str, routed_status: str = "done") -> list[tuple]:
    types = _catalog_types(root)
    out = {}
    for row in _requests(root):
        _, type_, malformed = python_decode(row["body"])
        if malformed:
            out[row["request_id"]] = (row["request_id"], None, "malformed")
        elif type_ in types:
            out[row["request_id"]] = (row["request_id"], type_, routed_status)
        else:
            out[row["request_id"]] = (row["request_id"], type_, "invalid_type")
    return sorted(out.values(), key=repr)


def _queue_with(rows: list[dict], folder: str, name: str) -> None:
    """Deliver ``rows`` as one new Parquet file in the queue folder."""
    import pyarrow as pa

    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("request_id", pa.int64()), ("body", pa.string()),
                        ("enqueued_at", pa.timestamp("us", tz="UTC")),
                        ("content_type", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-")


@pytest.mark.parametrize("scale", SCALES)
def test_read_request_stream_keeps_every_row(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(request_streams.read_request_stream(spark, root), duck_for(root),
                     request_streams.READ_REQUEST_STREAM_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_dedupe_keeps_one_row_per_request(spark, scale):
    root = scale_dir(scale)
    df = request_streams.dedupe_redelivered_requests(spark, root)
    assert_same_rows(df, duck_for(root), request_streams.DEDUPE_REDELIVERED_REQUESTS_SQL)
    assert df.count() == df.select("request_id").distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_outcome_counts_match_brute_force(spark, scale):
    root = scale_dir(scale)
    types = _catalog_types(root)
    deliveries, ids = Counter(), defaultdict(set)
    for row in _requests(root):
        outcome = _outcome(row, types)
        deliveries[outcome] += 1
        ids[outcome].add(row["request_id"])
    want = sorted(((o, deliveries[o], len(ids[o])) for o in deliveries), key=repr)
    assert spark_rows(request_streams.request_outcome_counts(spark, root)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_requests_per_window_match_brute_force(spark, scale):
    root = scale_dir(scale)
    types = _catalog_types(root)
    ids = defaultdict(set)
    for row in _requests(root):
        hour = row["enqueued_at"].astimezone(dt.timezone.utc).replace(
            minute=0, second=0, microsecond=0, tzinfo=None)
        ids[(hour, _outcome(row, types))].add(row["request_id"])
    want = sorted(((h, o, len(v)) for (h, o), v in ids.items()), key=repr)
    assert spark_rows(request_streams.requests_per_window(spark, root)) == want


def test_serve_publishes_reports_and_records_outcomes(spark):
    root = scale_dir("sf0.001")
    run = _fresh("serve")
    out_root = os.path.join(run, "artifacts")
    outcomes = os.path.join(run, "outcomes")
    serve.serve_until_caught_up(spark, os.path.join(root, "report_requests.parquet"), root,
                                out_root, outcomes, os.path.join(run, "checkpoint"))
    assert spark_rows(serve.read_outcomes(spark, outcomes)) == _expected_outcomes(root)
    for key in ["csv/3.csv", "xlsx/3.xlsx", "pdf/3.pdf", "txt/4.txt"]:
        assert storage.size_of(os.path.join(out_root, key))


def test_failing_report_marks_requests_failed_and_stream_goes_on(spark):
    root = scale_dir("sf0.001")
    # A table folder without order_lines, so every report fails its input check.
    broken = _fresh("broken-tables")
    for name in ["report_requests", "report_catalog", "buyers", "purchase_orders"]:
        os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(broken, f"{name}.parquet"))
    run = _fresh("serve-broken")
    outcomes = os.path.join(run, "outcomes")
    serve.serve_until_caught_up(spark, os.path.join(broken, "report_requests.parquet"), broken,
                                os.path.join(run, "artifacts"), outcomes,
                                os.path.join(run, "checkpoint"))
    got = spark_rows(serve.read_outcomes(spark, outcomes))
    assert got == _expected_outcomes(root, routed_status="failed")


def test_restart_handles_only_new_rows_and_copies_add_nothing(spark):
    root = scale_dir("odd")
    rows = _requests(root)
    half = len(rows) // 2
    run = _fresh("serve-restart")
    queue, outcomes, checkpoint = (os.path.join(run, p) for p in ("queue", "outcomes", "ckpt"))
    out_root = os.path.join(run, "artifacts")
    _queue_with(rows[:half], queue, "piece-1.parquet")
    serve.serve_until_caught_up(spark, queue, root, out_root, outcomes, checkpoint)
    first_batches = {name: os.path.getmtime(os.path.join(outcomes, name))
                     for name in os.listdir(outcomes)}
    # The second delivery repeats some first-piece rows as redelivered copies.
    _queue_with(rows[half:] + rows[:10], queue, "piece-2.parquet")
    serve.serve_until_caught_up(spark, queue, root, out_root, outcomes, checkpoint)
    assert spark_rows(serve.read_outcomes(spark, outcomes)) == _expected_outcomes(root)
    for name, mtime in first_batches.items():
        assert os.path.getmtime(os.path.join(outcomes, name)) == mtime
    assert len(os.listdir(outcomes)) > len(first_batches)


def test_replayed_batch_overwrites_its_own_outcomes(spark):
    root = scale_dir("sf0.001")
    rows = _requests(root)
    run = _fresh("serve-replay")
    queue, outcomes, checkpoint = (os.path.join(run, p) for p in ("queue", "outcomes", "ckpt"))
    out_root = os.path.join(run, "artifacts")
    _queue_with(rows[:100], queue, "a.parquet")
    _queue_with(rows[100:], queue, "b.parquet")
    serve.serve_until_caught_up(spark, queue, root, out_root, outcomes, checkpoint,
                                max_files_per_trigger=1)
    before = spark_rows(serve.read_outcomes(spark, outcomes))
    # Forget the last commit, as if the run had crashed after writing its outcomes.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    serve.serve_until_caught_up(spark, queue, root, out_root, outcomes, checkpoint,
                                max_files_per_trigger=1)
    after = spark_rows(serve.read_outcomes(spark, outcomes))
    assert after == before == _expected_outcomes(root)
    assert os.path.exists(os.path.join(commits, str(last)))


def _first_deliveries_of(spark, queue: str, out: str, checkpoint: str,
                         max_files_per_trigger: int = 64) -> None:
    """Run the request ledger over ``queue`` until caught up; first deliveries go to ``out``."""
    columns = ["body", "enqueued_at", "content_type"]
    ledger = state.request_ledger(source.request_stream(spark, queue, max_files_per_trigger),
                                  columns)

    def handle(ledger_batch, batch_id):
        state.write_batch(state.first_deliveries(ledger_batch), out, batch_id)

    state.run_available(state.start_ledger(ledger, handle, checkpoint))


def test_dedupe_state_survives_restart(spark):
    rows = _requests(scale_dir("sf0.001"))
    run = _fresh("dedupe-restart")
    queue, out, checkpoint = (os.path.join(run, p) for p in ("queue", "out", "ckpt"))
    _queue_with(rows[:120], queue, "piece-1.parquet")
    _first_deliveries_of(spark, queue, out, checkpoint)
    _queue_with(rows[100:] + rows[:50], queue, "piece-2.parquet")
    _first_deliveries_of(spark, queue, out, checkpoint)
    got = state.batch_rows(spark, out, "request_id bigint, body string, "
                                       "enqueued_at timestamp, content_type string")
    assert got.count() == len({r["request_id"] for r in rows})
    assert got.count() == got.select("request_id").distinct().count()


def test_hot_request_counts_once_across_batches(spark):
    rows = _requests(scale_dir("sf0.001"))
    hot = rows[7]
    run = _fresh("hot-request")
    queue, out, checkpoint = (os.path.join(run, p) for p in ("queue", "out", "ckpt"))
    # One request makes up a third of all deliveries, spread over three files.
    for n, piece in enumerate([rows[:70], rows[70:140], rows[140:]]):
        _queue_with(piece + [hot] * (len(rows) // 3), queue, f"piece-{n}.parquet")
    _first_deliveries_of(spark, queue, out, checkpoint, max_files_per_trigger=1)
    got = spark_rows(state.batch_rows(spark, out, "request_id bigint, body string, "
                                                  "enqueued_at timestamp, content_type string"))
    want = sorted({r["request_id"]: (r["request_id"], r["body"],
                                     r["enqueued_at"].replace(tzinfo=None), r["content_type"])
                   for r in rows}.values(), key=repr)
    assert got == want


def test_window_counts_include_late_rows(spark):
    root = scale_dir("sf0.001")
    types = _catalog_types(root)
    ids = defaultdict(set)
    for row in _requests(root):
        hour = row["enqueued_at"].astimezone(dt.timezone.utc).replace(
            minute=0, second=0, microsecond=0, tzinfo=None)
        ids[(hour, _outcome(row, types))].add(row["request_id"])
    want = sorted(((h, o, len(v)) for (h, o), v in ids.items()), key=repr)
    run = _fresh("window-counts")
    table, checkpoint = os.path.join(run, "counts"), os.path.join(run, "ckpt")
    classified = serve.classify(source.request_stream(
        spark, os.path.join(root, "report_requests.parquet")), inputs.catalog(spark, root))
    state.run_available(stats.start_request_counts(
        classified, [stats.window_start(), "outcome"], table, checkpoint))
    assert spark_rows(stats.current_window_counts(spark, table)) == want


def test_outcome_counts_agree_after_every_delivery(spark):
    """Copies of one request arrive within a micro-batch and in later ones."""
    run = _fresh("growing-queue")
    queue, table = os.path.join(run, "queue"), os.path.join(run, "counts")
    catalog = inputs.catalog(spark, scale_dir("sf0.001"))
    csv, unknown = '{"data_id": 1, "type": "csv"}', '{"data_id": 1, "type": "none"}'
    pieces = [([(1, csv), (1, csv), (2, csv), (3, unknown)], {"csv": (3, 2), "invalid_type": (1, 1)}),
              ([(2, csv), (2, csv), (4, csv)], {"csv": (6, 3), "invalid_type": (1, 1)}),
              ([(1, csv), (3, unknown)], {"csv": (7, 3), "invalid_type": (2, 1)})]
    for rows, want in pieces:
        (spark.createDataFrame(rows, "request_id long, body string")
         .selectExpr("request_id", "body", "timestamp'2024-01-01' AS enqueued_at",
                     "'application/json' AS content_type")
         .coalesce(1).write.mode("append").parquet(queue))
        state.run_available(stats.start_outcome_counts(
            serve.classify(source.request_stream(spark, queue), catalog), table,
            os.path.join(run, "checkpoint")))
        got = {r.outcome: (r.deliveries, r.requests)
               for r in stats.current_outcome_counts(spark, table).collect()}
        assert got == want
