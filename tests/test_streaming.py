"""Streams produce the same table regardless of input order, micro-batch boundaries, replays or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundloom.plans import streams
from fundloom.sources.batches import batch_path
from fundloom.streaming import flows, prices, upsert
from fundloom.streaming.upsert import UpsertTable, read_landing_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    RAW_SCHEMAS,
    Stopped,
    assert_matches_sql,
    collect_sorted,
    response,
    write_raw_file,
)

STREAMS = {
    "prices": (
        "nav_feed",
        prices.ingest_prices,
        prices.price_table,
        streams.STREAM_NAV_FEED_INGEST_SQL,
    ),
    "board": (
        "nav_feed",
        prices.track_latest_prices,
        prices.price_board,
        streams.STREAM_LATEST_NAV_SQL,
    ),
    "flows": (
        "investor_transactions",
        flows.track_daily_flows,
        flows.flow_table,
        streams.STREAM_DAILY_FUND_FLOWS_SQL,
    ),
}


def inject_write_failure(monkeypatch, level: int, after_commit: bool) -> None:
    """Fail the next write to `level`, either after it commits or after a partial write with no _SUCCESS marker."""
    original_append = UpsertTable._append

    def failing_append(table, df, target_level, batch_no):
        if after_commit or target_level != level:
            original_append(table, df, target_level, batch_no)
        else:
            writer = df.limit(1).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.parquet(
                batch_path(table._level(df.sparkSession, level).path, batch_no)
            )
        if target_level == level:
            raise Stopped

    monkeypatch.setattr(UpsertTable, "_append", failing_append)


@pytest.mark.parametrize(
    ("kind", "stop"),
    [
        *((kind, (1, False)) for kind in STREAMS),
        ("flows", (0, False)),
        ("flows", (0, True)),
        ("flows", (1, True)),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, kind, stop
):
    monkeypatch.setattr(upsert, "LEVEL_BATCHES", 2)
    source, start_stream, get_table, sql = STREAMS[kind]
    rows = generate_edge_case_tables()[source]
    random.Random(7).shuffle(rows)
    landing_dir = tmp_path / "landing"
    path = str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")

    def run_stream():
        start_stream(
            read_landing_stream(
                spark, landing_dir, RAW_SCHEMAS[source], files_per_batch=1
            ),
            path,
            checkpoint,
        ).awaitTermination()

    write_raw_file(landing_dir / "0.parquet", source, rows[0::3])
    run_stream()
    write_raw_file(landing_dir / "1.parquet", source, rows[1::3])
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        inject_write_failure(patcher, *stop)
        run_stream()
    write_raw_file(landing_dir / "2.parquet", source, rows[2::3])
    write_raw_file(landing_dir / "3.parquet", source, [])
    run_stream()

    stored_df = get_table(path).read(spark)
    assert_matches_sql(
        (
            stored_df.drop("fetch_id", "previous_fetch_id")
            if kind == "board"
            else stored_df
        ),
        sql,
        awkward_dir,
    )


@pytest.mark.parametrize("kind", STREAMS)
def test_single_scheme_upsert_writes_one_row_regardless_of_table_size(
    spark, tmp_path, kind
):
    source, start_stream, get_table, _ = STREAMS[kind]
    landing_dir = tmp_path / "landing"
    path = tmp_path / "table"

    def ingest_batch(fetch_id: int, codes: range) -> dict:
        order = {
            "transaction_date": "2021-01-05",
            "transaction_type": "sip",
            "amount_inr": fetch_id,
        }
        responses = [
            response(fetch_id, code, ("05-01-2021", str(fetch_id))) for code in codes
        ]
        rows = (
            responses
            if source == "nav_feed"
            else [order | {"amfi_code": code} for code in codes]
        )
        write_raw_file(landing_dir / f"{fetch_id}.parquet", source, rows)
        start_stream(
            read_landing_stream(spark, landing_dir, RAW_SCHEMAS[source]),
            path,
            tmp_path / "checkpoint",
        ).awaitTermination()
        return {
            part_file: pq.read_metadata(part_file).num_rows
            for part_file in path.rglob("*.parquet")
        }

    before = ingest_batch(5, range(2000))
    after = ingest_batch(4, range(1))
    assert before.items() < after.items() and (
        sum(before.values()),
        sum(after.values()),
    ) == (2000, 2001)
    # An earlier fetch overwrites the price history but not the latest-price table; a late order adds to its daily total.
    column, expected = {
        "prices": ("nav", [4, 5]),
        "board": ("nav", [5, 5]),
        "flows": ("net_flow_inr", [9, 5]),
    }[kind]
    assert collect_sorted(get_table(path).read(spark), "amfi_code", f"int({column})")[
        :2
    ] == list(enumerate(expected))
    with pytest.raises(ValueError, match="another checkpoint"):
        start_stream(
            read_landing_stream(spark, landing_dir, RAW_SCHEMAS[source]),
            path,
            tmp_path / "new checkpoint",
        )


def test_running_latest_price_stream_applies_restatements(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    path = str(tmp_path / "board")

    def ingest_batch(fetch_id, *records):
        write_raw_file(
            tmp_path / "incoming.parquet", "nav_feed", [response(fetch_id, 1, *records)]
        )
        (tmp_path / "incoming.parquet").rename(landing_dir / f"{fetch_id}.parquet")
        query.processAllAvailable()
        return collect_sorted(
            prices.price_board(path).read(spark), "nav", "previous_nav", "change_pct"
        )

    landing_dir.mkdir()
    responses_df = read_landing_stream(spark, landing_dir, RAW_SCHEMAS["nav_feed"])
    query = prices.track_latest_prices(
        responses_df, path, str(tmp_path / "checkpoint"), every="200 milliseconds"
    )
    try:
        assert ingest_batch(5, ("02-01-2026", "11")) == [("11.0000", None, None)]
        assert ingest_batch(3, ("02-01-2026", "99"), ("01-01-2026", "8")) == [
            ("11.0000", "8.0000", "37.50")
        ]
        assert ingest_batch(4, ("01-01-2026", "10")) == [
            ("11.0000", "10.0000", "10.00")
        ]
    finally:
        query.stop()
