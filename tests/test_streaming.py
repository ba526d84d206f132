"""Check that streaming jobs match batch results regardless of micro-batch boundaries or interruptions."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.evaluation import shop_month_errors
from shelfcast.operators.history import lifetime_totals
from shelfcast.operators.monthly import monthly_sales
from shelfcast.operators.submission import (
    join_forecasts_to_requests,
    get_latest_forecasts,
    get_valid_forecasts,
)
from shelfcast.sources import tables
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.demand import MonthlySalesStream, PairHistoryStream
from shelfcast.streaming.feeds import FileStreamSource
from shelfcast.streaming.forecasts import ForecastTrackingStream, RequestStream
from shelfcast.streaming.ingest import (
    LoadQualityStream,
    SalesCsvStream,
    compute_load_quality,
)
from tests.support.compare import assert_same_rows
from tests.support.folders import SALES_HEADER, sale, write_lines, write_table
from tests.support.frames import collect_sorted_tuples


def build_streaming_case(name, spark, data_dir, output_dir):
    """Return a streaming job, its source table name and the expected result computed in batch mode."""
    sales_df = tables.daily_sales(spark, data_dir)
    requests_df = tables.forecast_requests(spark, data_dir)
    monthly_df = monthly_sales(clean_sales(sales_df))
    scores_df = tables.outside_scores(spark, data_dir)
    scores_path = tables.table_path(data_dir, "outside_scores")
    if name == "answers":
        expected_df = join_forecasts_to_requests(
            requests_df, get_latest_forecasts(scores_df)
        )
        return RequestStream(output_dir, scores_path), "forecast_requests", expected_df
    job, expected_df = {
        "monthly": (MonthlySalesStream(output_dir), monthly_df),
        "pairs": (PairHistoryStream(output_dir), lifetime_totals(monthly_df)),
        "quality": (LoadQualityStream(output_dir), compute_load_quality(sales_df)),
        "tracking": (
            ForecastTrackingStream(output_dir, scores_path),
            shop_month_errors(get_valid_forecasts(scores_df), monthly_df),
        ),
    }[name]
    return job, "daily_sales", expected_df


@pytest.mark.parametrize("name", ["monthly", "pairs", "quality", "tracking", "answers"])
def test_job_recovers_from_failure_before_and_after_every_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job, source_table, expected_df = build_streaming_case(
        name, spark, odd_dir, str(tmp_path / "out")
    )
    rows = [
        tuple(row.values())
        for row in pq.read_table(tables.table_path(odd_dir, source_table)).to_pylist()
    ]
    random.Random(5).shuffle(rows)
    for file_index in range(2):
        write_table(
            tmp_path / "landing" / f"{file_index}.parquet",
            source_table,
            rows[file_index::2],
        )

    original_publish = VersionedTable._publish
    attempted_commits = set()

    def failing_publish(table, version, commit):
        if (table.folder, version) in attempted_commits:
            original_publish(table, version, commit)
        attempted_commits.add((table.folder, version))
        raise InterruptedError("stopped by the test")

    def try_run_job():
        try:
            job.start(
                FileStreamSource(spark, str(tmp_path / "landing"), files_per_batch=1)
            ).awaitTermination()
        except (InterruptedError, StreamingQueryException) as exc:
            assert "stopped by the test" in str(exc)
            return False
        return True

    monkeypatch.setattr(VersionedTable, "_publish", failing_publish)
    n_failures = next(attempt for attempt in range(20) if try_run_job())

    assert n_failures == 2 * len(attempted_commits) >= 4
    assert_same_rows(job.read(spark), expected_df)


def backdate_file(path):
    """Set a file's access and modification times to one year ago to simulate a backfill."""
    os.utime(path, (time.time() - 365 * 86_400,) * 2)


@pytest.mark.parametrize("name", ["monthly", "pairs", "quality", "tracking", "answers"])
def test_backdated_file_is_processed_exactly_once_after_restart(
    spark, odd_dir, tmp_path, name
):
    job, source_table, expected_df = build_streaming_case(
        name, spark, odd_dir, str(tmp_path / "out")
    )
    rows = [
        tuple(row.values())
        for row in pq.read_table(tables.table_path(odd_dir, source_table)).to_pylist()
    ]
    source = FileStreamSource(spark, str(tmp_path / "landing"))
    write_table(tmp_path / "landing" / "new.parquet", source_table, rows[::2])
    job.start(source).awaitTermination()

    write_table(tmp_path / "landing" / "old.parquet", source_table, rows[1::2])
    backdate_file(tmp_path / "landing" / "old.parquet")
    for _ in range(2):
        job.start(source).awaitTermination()

    assert_same_rows(job.read(spark), expected_df)


def test_late_return_cancels_monthly_sales_and_publishes_only_affected_pair(
    spark, tmp_path
):
    job = PairHistoryStream(str(tmp_path / "out"))
    source = FileStreamSource(spark, str(tmp_path / "landing"))
    batches = [
        [sale(0, 1, 10, 2.0), sale(3, 1, 10, 1.0, 8.0), sale(3, 1, 11, 1.0)],
        [sale(3, 1, 10, -1.0, 6.0)],
    ]
    for batch_id, rows in enumerate(batches):
        write_table(tmp_path / "landing" / f"{batch_id}.parquet", "daily_sales", rows)
        job.start(source).awaitTermination()

    assert collect_sorted_tuples(job.read(spark)) == [
        (1, 10, 1, 0, 2.0, 7.0),
        (1, 11, 1, 3, 1.0, 10.0),
    ]
    assert collect_sorted_tuples(job.read(spark, since_batch=1)) == [
        (1, 10, 1, 0, 2.0, 7.0)
    ]


def test_pair_history_reads_each_batch_once(spark, tmp_path):
    job = PairHistoryStream(str(tmp_path / "out"))
    source = FileStreamSource(spark, str(tmp_path / "landing"), files_per_batch=1)
    for month in range(2):
        rows = [sale(month, 1, item, 1.0) for item in range(5)]
        write_table(tmp_path / "landing" / f"{month}.parquet", "daily_sales", rows)

    query = job.start(source)
    query.awaitTermination()

    assert [progress.numInputRows for progress in query.recentProgress] == [5, 5]


def test_invalid_empty_and_compacted_batches_publish_only_affected_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.versioned.COMPACTED_STEPS", 4)
    job = PairHistoryStream(str(tmp_path / "out"))
    source = FileStreamSource(spark, str(tmp_path / "landing"))
    invalid_rows = [sale(0, None, 10, 1.0), sale(0, 1, None, 1.0), sale(0, 1, 11, None)]
    batches = [
        (invalid_rows, []),
        (
            [sale(0, 1, 10, 2.0)] * 2 + [sale(1, 1, 11, 1.0)],
            [(1, 10, 1, 0, 4.0, 10.0), (1, 11, 1, 1, 1.0, 10.0)],
        ),
        ([], []),
        ([sale(2, 1, 10, 30.0, 7.0), *invalid_rows], [(1, 10, 2, 2, 24.0, 7.0)]),
        ([sale(1, 1, 11, -1.0, 6.0)], [(1, 11, 0, None, 0.0, 8.0)]),
        (invalid_rows, []),
    ]
    for batch_id, (rows, expected_changes) in enumerate(batches):
        write_table(tmp_path / "landing" / f"{batch_id}.parquet", "daily_sales", rows)
        job.start(source).awaitTermination()
        assert (
            collect_sorted_tuples(job.read(spark, since_batch=batch_id))
            == expected_changes
        )

    assert collect_sorted_tuples(job.read(spark)) == [
        (1, 10, 2, 2, 24.0, 7.0),
        (1, 11, 0, None, 0.0, 8.0),
    ]


def test_tracking_reflects_scores_inserted_updated_or_deleted_after_sales(
    spark, tmp_path
):
    scores_path = tmp_path / "scores" / "issued.parquet"
    job = ForecastTrackingStream(str(tmp_path / "out"), str(scores_path))
    source = FileStreamSource(spark, str(tmp_path / "landing"))
    write_table(
        tmp_path / "landing" / "sales.parquet",
        "daily_sales",
        [sale(1, 1, 10, 2.0), sale(2, 1, 10, 5.0)],
    )
    write_table(
        scores_path,
        "outside_scores",
        [(0, 1, 10, 1.0, 1.0, None), (1, 1, 10, 1.0, 3.0, None)],
    )
    job.start(source).awaitTermination()
    assert collect_sorted_tuples(job.read(spark)) == [
        (0, 1, 1, 0.0, 1.0, 0, 1.0),
        (1, 1, 1, 2.0, 3.0, 0, 1.0),
    ]

    write_table(
        scores_path,
        "outside_scores",
        [(1, 1, 10, 1.0, 2.0, None), (2, 1, 10, 0.5, 4.0, None)],
    )
    job.start(source).awaitTermination()

    assert collect_sorted_tuples(job.read(spark)) == [
        (1, 1, 1, 2.0, 2.0, 0, 0.0),
        (2, 1, 1, 5.0, 2.0, 1, 3.0),
    ]


def test_csv_files_are_appended_once_across_restarts_and_while_polling(spark, tmp_path):
    # The malformed lines are synthetic test data.
    job = SalesCsvStream(str(tmp_path / "out"))
    landing_dir = tmp_path / "landing"
    write_lines(
        landing_dir / "a.csv",
        SALES_HEADER,
        "a,0,1,10,5,1",
        "a,0,1,10,5,1",
        "junk",
        "a,0,1,10,5,1,surplus",
    )
    for _ in range(2):
        job.start(FileStreamSource(spark, str(landing_dir))).awaitTermination()

    write_lines(
        landing_dir / "b.csv",
        SALES_HEADER.replace(",", " , "),
        "",
        ',1.9,"2",10,0,-1',
        "b,0,1,10,-5,1",
    )
    write_lines(
        landing_dir / "c.csv", SALES_HEADER, ",".join(reversed(SALES_HEADER.split(",")))
    )
    backdate_file(landing_dir / "b.csv")
    polling_query = job.start(
        FileStreamSource(spark, str(landing_dir), interval="100 milliseconds")
    )
    polling_query.processAllAvailable()
    polling_query.stop()

    assert collect_sorted_tuples(job.read(spark)) == [
        (None, 1, 2, 10, 0.0, -1.0),
        *[("a", 0, 1, 10, 5.0, 1.0)] * 2,
    ]
