"""Test that a rerun processes all newly arrived rows, regardless of their timestamps."""

import datetime as dt
import logging
import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from digitlens.cli import find_jobs
from digitlens.plans import incremental_sql
from digitlens.sources.arrivals import Arrivals
from digitlens.sources.tables import ARRIVAL_COLUMNS
from digitlens.streaming import final_tables_sql
from digitlens.streaming.histograms import DailyEventTests, stream_event_daily_tests
from digitlens.streaming.quote_feeds import BlockAlarms
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    collect_sorted_tuples,
    write_table,
)

JOBS = find_jobs()
RESUMABLE_JOBS = [
    "quotes_upsert",
    "histogram_merge",
    "results_refresh",
    *(name for name in JOBS if name.startswith("stream_")),
]


@pytest.fixture(scope="module", params=["rewritten_file", "added_files"])
def second_runs(request, spark, awkward_dir, tmp_path_factory):
    """Run each resumable job on half of each table, then rerun it after the rest arrives.

    The first half contains the latest row, so every row in the second half has an earlier or
    equal timestamp.
    """
    data_dir = tmp_path_factory.mktemp(request.param)
    pq.write_table(
        pq.read_table(f"{awkward_dir}/listings.parquet"), data_dir / "listings.parquet"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def write_batch(batch_index):
        for name, arrival_col in ARRIVAL_COLUMNS.items():
            table = pq.read_table(f"{awkward_dir}/{name}.parquet")
            batch = table.sort_by([(arrival_col, "descending")])[batch_index::2]
            path = data_dir / f"{name}.parquet"
            if request.param == "rewritten_file":
                pq.write_table(table if batch_index else batch, path)
            else:
                path.mkdir(exist_ok=True)
                pq.write_table(batch, path / f"half-{batch_index}.parquet")

    def run_job(name):
        return JOBS[name](session, str(data_dir), f"{data_dir}/out").toArrow()

    for batch_index in range(2):
        write_batch(batch_index)
        with ThreadPoolExecutor(6) as pool:
            results = dict(zip(RESUMABLE_JOBS, pool.map(run_job, RESUMABLE_JOBS)))
    # Only the order-dependent job should have restarted from scratch.
    assert [path.parent.name for path in data_dir.glob("out/*/restart-*")] == [
        "block_alarms"
    ]
    return results


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_incremental_run_matches_full_recompute(second_runs, awkward_dir, name):
    sql_module = final_tables_sql if name.startswith("stream_") else incremental_sql
    assert_same_rows(
        second_runs[name], run_sql(awkward_dir, getattr(sql_module, name.upper()))
    )


def test_blocks_resume_after_new_and_redelivered_quotes(spark, awkward_dir, tmp_path):
    quotes = pq.read_table(f"{awkward_dir}/quotes.parquet").to_pylist()
    write_table(
        tmp_path, "quotes", [row for row in quotes if row["fetched_at"].year < 2020]
    )
    JOBS["stream_first_alarm"](spark, str(tmp_path), str(tmp_path))
    write_table(tmp_path, "quotes", quotes + quotes[:50])
    resumed_df = JOBS["stream_first_alarm"](spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        resumed_df, run_sql(awkward_dir, final_tables_sql.STREAM_FIRST_ALARM)
    )
    assert len(list(tmp_path.glob("block_alarms/symbols/_finished/[0-9]*"))) == 6


def test_live_stream_reports_out_of_order_quotes(spark, tmp_path, caplog):
    caplog.set_level(logging.WARNING, "digitlens")
    noon = dt.datetime(2025, 3, 3, 12)
    schema = "symbol string, fetched_at timestamp_ntz, quote_id long, close double, volume double"
    job = BlockAlarms(spark, str(tmp_path), block_size=1)
    for batch_id, ids in enumerate([(1, 5), (3, 5, 6)]):
        quotes_df = frame(
            spark, schema, [("A", noon, quote_id, 1.0, 100.0) for quote_id in ids]
        )
        job.store(job.plan(quotes_df), batch_id)
    assert collect_sorted_tuples(job.out_of_order.read()) == [("A", noon, 3)]
    assert job.result().first().blocks == 3
    assert "1 quotes came out of order" in caplog.text


def append_events(spark, data_dir, day, count=1):
    rows = [(dt.datetime(2025, 1, day), "click", 1.0)] * count
    events_df = frame(spark, "ts timestamp_ntz, event_type string, value double", rows)
    events_df.coalesce(1).write.mode("append").parquet(f"{data_dir}/events.parquet")


def test_streams_directory_in_place_and_prunes_count_partitions_by_day(spark, tmp_path):
    for day in (1, 2, 3):
        append_events(spark, tmp_path, day)
    stream_event_daily_tests(spark, str(tmp_path), str(tmp_path))
    existing_files = set(tmp_path.glob("events.parquet/part-*"))
    append_events(spark, tmp_path, day=2, count=4)
    # Simulate a file moved into the directory, which keeps its old modification time.
    os.utime(
        *set(tmp_path.glob("events.parquet/part-*")) - existing_files, (10**9, 10**9)
    )
    stats_df = stream_event_daily_tests(spark, str(tmp_path), str(tmp_path))
    daily_rows = stats_df.filter("dimension = 'd1'").sort("event_day").collect()
    assert [row.n for row in daily_rows] == [1, 5, 1]

    job = DailyEventTests(spark, f"{tmp_path}/daily_event_tests")
    assert job.counts.batch_ids() == [0, 1, 2, 3] and not list(tmp_path.glob("*/inbox"))
    input_files = job.counts.increments(
        matching=job.counts.changes(3).select(*job.series)
    ).inputFiles()
    epoch_day = (dt.date(2025, 1, 2) - dt.date(1970, 1, 1)).days
    assert len(input_files) == 2 and all(
        f"/section={epoch_day}/" in path for path in input_files
    )


@pytest.mark.parametrize("as_folder", [False, True])
def test_deleted_source_rows_trigger_one_full_reload(
    spark, tmp_path, caplog, as_folder
):
    def overwrite_and_ingest(*values):
        if as_folder:
            events_df = frame(
                spark, "value double, event_type string", [(v, "a[1]") for v in values]
            )
            events_df.write.parquet(
                f"{tmp_path}/events.parquet", "overwrite", ["event_type"]
            )
        else:
            write_table(
                tmp_path, "events", [{"value": v, "event_type": "a[1]"} for v in values]
            )
        first_run, rerun = (
            Arrivals(spark, str(tmp_path), "events", f"{tmp_path}/job") for _ in "12"
        )
        assert first_run.folder == rerun.folder and len(rerun.deliveries()) == 1
        rows = sorted(
            row
            for batch in rerun.batches()
            for row in collect_sorted_tuples(batch.drop("ts"))
        )
        assert rows == [("a[1]", value) for value in values]
        return rerun.folder

    assert overwrite_and_ingest(1.0, 1.0, 2.0) == f"{tmp_path}/job"
    assert overwrite_and_ingest(1.0, 2.0, 3.0, 4.0) == f"{tmp_path}/job/restart-1"
    assert "starting again" in caplog.text
