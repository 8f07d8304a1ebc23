"""Tests comparing streaming jobs with their batch SQL across micro-batches, crashes and replays."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.queries import streams
from tallyhouse.streaming import cancellations, ingest, totals
from tallyhouse.streaming.feed import Feed
from tallyhouse.streaming.sink import RETAINED_VERSIONS, write_to_warehouse
from tests.support import (
    FEED_START,
    make_arrow_table,
    assert_same_rows,
    make_line,
    collect_rows,
    make_sales_df,
)

# Maps each output table to its streaming job and the batch SQL for its expected contents.
JOBS = {
    ingest.FEED_SALES: (ingest.clean_feed, streams.STREAM_CLEAN_SALES_SQL),
    totals.DAILY_KPIS: (totals.daily_kpis, streams.STREAM_DAILY_KPIS_SQL),
    totals.LIVE_REVENUE: (totals.star_revenue, streams.STREAM_STAR_REVENUE_SQL),
    totals.CUSTOMER_SPEND: (totals.customer_spend, streams.STREAM_CUSTOMER_SPEND_SQL),
    cancellations.ALERTS: (
        cancellations.cancellation_alerts,
        streams.STREAM_CANCELLATION_ALERTS_SQL,
    ),
    cancellations.MATCHES: (
        cancellations.cancellation_matches,
        streams.STREAM_CANCELLATION_MATCHES_SQL,
    ),
}


def write_feed_file(feed_dir: Path, rows: list[dict]) -> None:
    feed_dir.mkdir(exist_ok=True)
    filename = f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, schemas.INVOICE_FEED), feed_dir / filename)


def make_feed_line(line_id: int, hours: float = 0, **overrides) -> dict:
    return make_line(
        line_id=line_id, posted_at=FEED_START + timedelta(hours=hours), **overrides
    )


def delete_checkpoint_commit(checkpoint_dir: Path, batch_id: int) -> None:
    """Simulate a crash between writing a batch and recording it in Spark's commit log."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink()


def test_failed_batch_is_applied_exactly_once_on_restart(spark, warehouse, tmp_path):
    failures = [ConnectionError("made-up failure")]

    def append_and_fail_once(change, batch_df) -> None:
        change.append("copy", batch_df)
        if failures:
            raise failures.pop()

    def run_stream() -> None:
        feed = Feed(spark, str(tmp_path / "feed"))
        write_to_warehouse(
            feed.lines(), warehouse, "copy", append_and_fail_once
        ).awaitTermination()

    write_feed_file(
        tmp_path / "feed", [make_feed_line(1), make_feed_line(1), make_feed_line(2)]
    )
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert "copy" not in warehouse.snapshot()
    run_stream()
    assert_same_rows(warehouse.table("copy").select("line_id"), [(1,), (2,)])


def test_late_data_retracts_alerts(spark, warehouse, tmp_path):
    def ingest_and_collect_alerts(rows: list[dict]) -> list[tuple]:
        write_feed_file(tmp_path / "feed", rows)
        feed = Feed(spark, str(tmp_path / "feed"), max_delay="90 days")
        cancellations.cancellation_alerts(feed, warehouse).awaitTermination()
        return collect_rows(
            warehouse.table(cancellations.ALERTS), "cancellation_rate_pct"
        )

    lines_at_threshold = [
        make_feed_line(line_id, invoice="C1" if line_id < 2 else "1")
        for line_id in range(10)
    ]
    assert ingest_and_collect_alerts(lines_at_threshold) == [(20.0,)] * 7
    assert ingest_and_collect_alerts(
        [make_feed_line(10, hours=-24), *lines_at_threshold]
    ) == [(20.0,)]


def test_matching_window_bounds_are_inclusive(spark, warehouse, tmp_path):
    sales = [
        make_feed_line(1, 0),
        make_feed_line(2, 720),
        make_feed_line(3, -0.001),
        make_feed_line(4, 720.001),
    ]
    for rows in ([make_feed_line(9, 720, invoice="C1")], sales):
        write_feed_file(tmp_path / "feed", rows)
    feed = Feed(spark, str(tmp_path / "feed"), files_per_batch=1)
    cancellations.cancellation_matches(feed, warehouse).awaitTermination()
    matches_df = warehouse.table(cancellations.MATCHES).select(
        "sale_line_id", "seconds_after"
    )
    assert_same_rows(matches_df, [(1, 720 * 3600), (2, 0)])


@pytest.mark.parametrize("table", sorted(JOBS.keys() - {ingest.FEED_SALES}))
def test_jobs_prune_unused_text_columns(spark, warehouse, tmp_path, monkeypatch, table):
    for module in (totals, cancellations):
        monkeypatch.setattr(
            module, "write_to_warehouse", lambda stream, *_, **__: stream
        )
    monkeypatch.setattr(totals, "seed_customer_spend", lambda _: None)
    write_feed_file(tmp_path / "feed", [make_feed_line(1)])
    stream = JOBS[table][0](Feed(spark, str(tmp_path / "feed")), warehouse)
    query = (
        stream.writeStream.format("noop")
        .outputMode("update")
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "checkpoint"))
    )
    query.awaitTermination()
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", query._jsq.explainInternal(False)
    )
    assert "invoice#" in columns and not re.search("description|country", columns)


def test_retained_versions_stay_bounded_across_batches(spark, warehouse, tmp_path):
    for line_id in range(10):
        write_feed_file(tmp_path / "feed", [make_feed_line(line_id)])
    totals.seed_customer_spend(warehouse, make_sales_df(spark, [make_line()]))
    feed = Feed(spark, str(tmp_path / "feed"), files_per_batch=1)
    totals.customer_spend(feed, warehouse).awaitTermination()
    assert collect_rows(warehouse.table(totals.CUSTOMER_SPEND), "total_spend") == [
        (11,)
    ]
    assert (
        len(warehouse.root.subfolders(f"tables/{totals.CUSTOMER_SPEND}"))
        == RETAINED_VERSIONS + 1
    )
