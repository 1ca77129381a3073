"""Incremental and streaming jobs are stopped at awkward moments, and must end up the same."""

import datetime as dt
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from digitlens.cli import find_jobs
from digitlens.plans import incremental, incremental_sql
from digitlens.plans.ingest_sql import INGEST_STATUS
from digitlens.sources.arrivals import Arrivals
from digitlens.sources.batch_table import (
    BatchTable,
    CountsTable,
    DeduplicatedTable,
    KeyedTable,
)
from digitlens.sources.folders import Folder
from digitlens.streaming import final_tables_sql
from digitlens.streaming.quote_feeds import DownloadIngest
from digitlens.streaming.trade_windows import SlidingAlerts
from tests.support import assert_same_rows, frame, run_sql, collect_sorted_tuples


class Stopped(Exception):
    pass


@contextmanager
def stop_before_commit(number):
    """Stop a job when it has written its data for the ``number``-th time but not recorded that."""
    mark, commits = Folder.mark, []

    def mark_or_stop(folder, name):
        if folder.path.endswith("_finished"):
            commits.append(name)
            if len(commits) == number:
                raise Stopped
        mark(folder, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "mark", mark_or_stop)
        with pytest.raises((Stopped, StreamingQueryException)):
            yield
    assert len(commits) == number


def test_keyed_and_counts_tables_across_merges(spark, tmp_path):
    def opened():
        kinds = (KeyedTable, CountsTable)
        return [
            kind(spark, f"{tmp_path}/{kind.__name__}", ["key"], 2) for kind in kinds
        ]

    batches = [
        [("a", 1), (None, 1)],
        [("b", 2)],
        [("a", -1)],
        [("c", 4)],
        [(None, 5), ("c", -4)],
    ]
    for batch_id, rows in enumerate(batches):
        for table in opened():
            assert table.commit(
                batch_id, frame(spark, "key string, figure bigint", rows)
            )
            assert not table.commit(batch_id, spark.range(1))

    keyed, counts = opened()
    # The first four batches were merged in pairs, and those two mergers once more.
    superseded = [Path(folder).name.split("-") for folder in keyed.superseded_folders()]
    assert sorted(level for _, level, _ in superseded) == ["0", "0", "0", "0", "1", "1"]
    assert collect_sorted_tuples(keyed.read()) == [
        ("a", -1),
        ("b", 2),
        ("c", -4),
        (None, 5),
    ]
    assert collect_sorted_tuples(counts.read()) == [("b", 2), (None, 6)]
    assert collect_sorted_tuples(
        counts.read(matching=counts.changes(4).select("key"))
    ) == [(None, 6)]
    with pytest.raises(ValueError, match="cannot follow"):
        keyed.commit(-1, keyed.read())


def test_upserts_in_any_order_and_twice_give_the_same_bars(
    spark, awkward_dir, tmp_path
):
    first, second, third = Arrivals(
        spark, awkward_dir, "quotes", str(tmp_path)
    ).batches()
    bars = incremental.CurrentBars(spark, str(tmp_path))
    bars.merge(0, third)
    before = bars.read().toArrow()
    with stop_before_commit(1):
        bars.merge(1, first)
    assert_same_rows(bars.read(), before)

    for batch_id, batch in enumerate([first, second, first], start=1):
        bars.merge(batch_id, batch)
    assert bars.table.changes(3).isEmpty()
    assert_same_rows(bars.read(), run_sql(awkward_dir, incremental_sql.QUOTES_UPSERT))


def test_counts_resume_after_a_stop_between_their_two_tables(
    spark, awkward_dir, tmp_path
):
    with stop_before_commit(4):
        incremental.histogram_merge(spark, awkward_dir, str(tmp_path))
    resumed = incremental.histogram_merge(spark, awkward_dir, str(tmp_path))
    assert_same_rows(resumed, run_sql(awkward_dir, incremental_sql.HISTOGRAM_MERGE))
    stored = incremental.CurrentHistogram(spark, f"{tmp_path}/current_histogram")
    assert not stored.counts.changes(1).where("observed < 0").isEmpty()


def test_a_refresh_stamps_only_the_touched_symbols(spark, tmp_path):
    schema = "symbol string, close double, volume double, fetched_at timestamp_ntz"
    before = dt.datetime(2024, 1, 1)
    since = dt.datetime(2025, 1, 1)
    old = frame(
        spark, schema, [("IDLE", 1.0, None, before), ("BUSY", 2.0, None, before)]
    )
    new = frame(spark, schema, [("BUSY", 3.0, 400.0, since)])
    results = incremental.CurrentResults(spark, str(tmp_path), since)
    results.refresh(0, old, run_time=dt.datetime(2025, 1, 1))
    for day in (2, 3):
        results.refresh(1, old.union(new), new, run_time=dt.datetime(2025, 1, day))
    assert collect_sorted_tuples(
        results.read().select("symbol", "column", "outcome", "run_time")
    ) == [
        ("BUSY", "close", "updated", "2025-01-02 00:00:00"),
        ("BUSY", "volume", "inserted", "2025-01-02 00:00:00"),
        ("IDLE", "close", "kept", "2025-01-01 00:00:00"),
    ]


def test_a_backfill_skips_finished_years_and_redoes_only_those_asked(spark, tmp_path):
    def files(year):
        return set((tmp_path / f"quote_year={year}").glob("part-*"))

    rows = [("A", dt.date(year, 12, 31), 1.0, None) for year in (2020, 2021, 2022)]
    quotes = frame(spark, "symbol string, date date, close double, volume double", rows)
    yearly = incremental.YearlyVerdicts(spark, str(tmp_path))
    with stop_before_commit(2):
        yearly.backfill(quotes, years_per_step=1)
    assert collect_sorted_tuples(yearly.read().select("quote_year")) == [(2020,)]

    untouched = files(2020)
    assert yearly.backfill(quotes) == [2021, 2022]
    assert collect_sorted_tuples(yearly.read().select("quote_year", "n")) == [
        (2020, 1),
        (2021, 1),
        (2022, 1),
    ]

    revised = quotes.union(quotes).where("year(date) <> 2022")
    with stop_before_commit(1):
        yearly.backfill(revised, redo=[2021, 2022])
    assert yearly.finished_years() == [2020]
    assert yearly.backfill(revised) == [2021, 2022]
    assert collect_sorted_tuples(yearly.read().select("quote_year", "n")) == [
        (2020, 1),
        (2021, 2),
    ]
    assert files(2020) == untouched


def test_a_live_stream_withdraws_an_alert_and_leaves_the_session_alone(spark, tmp_path):
    noon = dt.datetime(2025, 3, 3, 12)
    schema = "trade_id bigint, broker_id bigint, amount decimal(24,4), traded_at timestamp_ntz"
    job = SlidingAlerts(spark, f"{tmp_path}/job")
    before = spark.conf.getAll

    def alerts_after(trades):
        rows = [(trade_id, 7, Decimal(amount), noon) for trade_id, amount in trades]
        frame(spark, schema, rows).write.mode("append").parquet(f"{tmp_path}/trades")
        job.start(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/trades")
        ).awaitTermination()
        return collect_sorted_tuples(job.result().select("window_start", "n"))

    ones = [(trade_id, 100) for trade_id in range(60)]
    assert alerts_after(ones) == [(dt.datetime(2025, 3, day), 60) for day in (1, 2, 3)]
    others = [(60 + place, int(200 * 5 ** (place / 140))) for place in range(140)]
    assert alerts_after(ones + others) == []
    assert spark.conf.getAll == before


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("stream_quotes_ingest", 2),
        ("stream_running_verdicts", 4),
        ("stream_event_daily_tests", 2),
        ("stream_summary_grading", 2),
        ("stream_hourly_conformity", 2),
        ("stream_hourly_conformity", 3),
        ("stream_sliding_alerts", 1),
        ("stream_broker_sessions", 3),
        ("stream_first_alarm", 2),
        ("stream_sector_drift", 4),
    ],
)
def test_streams_resume_without_losing_or_recounting(
    spark, awkward_dir, tmp_path, name, commit
):
    job = find_jobs()[name]
    with stop_before_commit(commit):
        job(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, getattr(final_tables_sql, name.upper()))
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3
    assert not spark.streams.active

    if name == "stream_hourly_conformity":
        late = BatchTable(spark, f"{tmp_path}/hourly_conformity/late_trades").read()
        assert late.count() == sum(expected["late"].to_pylist())
    if name == "stream_quotes_ingest":
        status = run_sql(awkward_dir, INGEST_STATUS).to_pandas()
        rejects = DownloadIngest(
            spark, f"{tmp_path}/download_ingest", symbols=None
        ).rejects()
        assert collect_sorted_tuples(rejects.groupBy("reason").count()) == [
            ("corrupt_line", status["corrupt_lines"].sum()),
            ("failed_download", status["failed_attempts"].sum()),
        ]


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_only_first_rows_are_kept_across_merges(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(
        "digitlens.sources.batch_table._MOST_BROADCAST_IDS", most_broadcast
    )
    batches = [
        [5, 5, None, None],
        [],
        [0, 5, -(2**63)],
        [None],
        [5, 0, None, 2**63 - 1, -(2**63)],
    ]
    firsts = [[5, None], [], [-(2**63), 0], [], [2**63 - 1]]
    for batch_id, (ids, first) in enumerate(zip(batches, firsts)):
        table = DeduplicatedTable(spark, str(tmp_path), "id", merge_every=2)
        rows = frame(
            spark, "id bigint, came_in int", [(each, batch_id) for each in ids]
        )
        assert table.commit(batch_id, rows) and not table.commit(batch_id, rows)
        assert collect_sorted_tuples(table.changes(batch_id)) == [
            (each, batch_id) for each in first
        ]
    assert collect_sorted_tuples(table.read()) == [
        (-(2**63), 2),
        (0, 2),
        (5, 0),
        (2**63 - 1, 4),
        (None, 0),
    ]


@pytest.mark.parametrize("commit", [5, 6])
def test_running_verdicts_resume_without_state_for_each_id(
    spark, awkward_dir, tmp_path, commit
):
    """The stops come after the second batch's quotes are stored, and after its counts are."""
    job = find_jobs()["stream_running_verdicts"]
    with stop_before_commit(commit):
        job(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, final_tables_sql.STREAM_RUNNING_VERDICTS)
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)
    assert not list(tmp_path.glob("*/checkpoint/state/*"))
