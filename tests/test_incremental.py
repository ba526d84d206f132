"""Tests for incrementally merged tables: batch replays, failure recovery and late-arriving records."""

from datetime import timedelta
from itertools import permutations

import pytest
from py4j.protocol import Py4JJavaError

from shelfcast.operators.panel import DemandInputs
from shelfcast.plans.current_forecasts import CurrentForecasts
from shelfcast.plans.feature_refresh import HistoryTable, build_history_rows
from shelfcast.plans.monthly_table import (
    MonthlyTable,
    PairLedger,
    compute_batch_cutoffs,
)
from shelfcast.queries.sales import MONTHLY_TOTALS_SQL
from shelfcast.sources import tables
from shelfcast.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows, run_sql
from tests.support.folders import FIRST_DAY, sale
from tests.support.frames import (
    physical_plan,
    make_requests_df,
    make_sales_df,
    make_scores_df,
    collect_sorted_tuples,
    make_values_df,
)


def test_clipping_applies_to_totals_and_batch_replay_is_idempotent(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    batches = [
        [sale(0, 1, 10, 15.0), sale(0, 1, 10, 15.0)],
        [],
        [sale(0, 1, 10, -12.0, 40.0), sale(1, 1, 10, 1.0)],
    ]
    for batch_id in (0, 0, 1, 2, 0, 2):
        table.merge(batch_id, make_sales_df(spark, batches[batch_id]))
    assert collect_sorted_tuples(table.read()) == [
        (0, 1, 10, 3, 18.0, 18.0, 20.0),
        (1, 1, 10, 1, 1.0, 1.0, 10.0),
    ]


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.merge(0, make_sales_df(spark, [sale(0, 1, 10, 1.0), sale(1, 1, 10, 1.0)]))
    january_dir, february_dir = table.table.live_folders([0, 1])
    table.merge(1, make_sales_df(spark, [sale(1, 2, 10, 1.0)]))
    assert (
        january_dir in table.table.live_folders()
        and february_dir not in table.table.live_folders()
    )


def test_single_pair_batch_writes_one_ledger_row_and_lookup_scans_one_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.versioned.COMPACTED_STEPS", 3)
    ledger = PairLedger(spark, str(tmp_path))
    late_sales = make_sales_df(spark, [sale(0, 1, 10, -6.0, 40.0)])
    ledger.merge(
        0, make_sales_df(spark, [sale(0, 1, item, 30.0) for item in range(50)])
    )
    (initial_dir,) = ledger.table.live_folders()

    for _ in range(2):
        ledger.merge(1, late_sales)

    assert (
        initial_dir in ledger.table.live_folders() and ledger.table.read().count() == 51
    )
    assert "EqualTo(bucket," in physical_plan(ledger.read(late_sales))
    assert collect_sorted_tuples(ledger.read(late_sales)) == [
        (0, 1, 10, 2, 24.0, 20.0, 25.0)
    ]

    ledger.merge(2, late_sales)

    assert len(ledger.table.live_folders()) == 1 and ledger.table.read().count() == 50
    assert collect_sorted_tuples(ledger.read(late_sales)) == [
        (0, 1, 10, 3, 18.0, 18.0, 30.0)
    ]
    assert collect_sorted_tuples(ledger.read(late_sales.limit(0))) == []


def test_rejects_out_of_order_batch(spark, tmp_path):
    with pytest.raises(ValueError, match="needs step 0"):
        MonthlyTable(spark, str(tmp_path)).merge(1, make_sales_df(spark, []))


def test_second_write_to_same_version_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "v double")
    table.replace_all(0, make_values_df(spark, [1.0]))
    with pytest.raises(Py4JJavaError, match="already exists"):
        table.replace_all(0, make_values_df(spark, [2.0]))
    assert collect_sorted_tuples(table.read()) == [(1.0,)]


def test_failed_merge_leaves_table_unchanged_and_restart_can_use_new_cutoffs(
    spark, odd_dir, tmp_path, monkeypatch
):
    sales = tables.daily_sales(spark, odd_dir)
    table = MonthlyTable(spark, str(tmp_path))
    table.catch_up(sales, [FIRST_DAY + timedelta(days=100)])
    rows_before = collect_sorted_tuples(table.read())

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.catch_up(sales, compute_batch_cutoffs(sales, 2))
    assert rows_before and collect_sorted_tuples(table.read()) == rows_before

    restarted_table = MonthlyTable(spark, str(tmp_path))
    restarted_table.catch_up(sales, compute_batch_cutoffs(sales, 5))
    assert_same_rows(restarted_table.read(), run_sql(MONTHLY_TOTALS_SQL, odd_dir))


def test_feature_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    sales = tables.daily_sales(spark, odd_dir)
    requests = tables.forecast_requests(spark, odd_dir)
    table = HistoryTable(spark, str(tmp_path))
    table.rebuild(
        sales, requests.filter("shop_id <> 2"), FIRST_DAY + timedelta(days=200)
    )

    for day in (330, 455, 2000):
        assert not table.refresh(
            sales, requests, FIRST_DAY + timedelta(days=day)
        ).isEmpty()
    assert table.refresh(sales, requests, FIRST_DAY + timedelta(days=2000)).isEmpty()

    assert_same_rows(table.read(), build_history_rows(DemandInputs.of(sales, requests)))


def test_late_record_updates_only_changed_rows(spark, tmp_path):
    on_time_sales = [sale(0, 1, 10, 25.0), sale(1, 1, 11, 1.0)]
    late_sales = [sale(0, 1, 10, -2.0, day=90), sale(1, 1, 11, 2.0, day=90)]
    sales = make_sales_df(spark, on_time_sales + late_sales)
    requests = make_requests_df(spark, [(0, 1, 10), (1, 1, 11)])
    table = HistoryTable(spark, str(tmp_path))
    assert (
        table.refresh(sales, requests, FIRST_DAY + timedelta(days=70))
        .filter("change_type = 'insert'")
        .count()
        == 6
    )

    changes = table.refresh(sales, requests, FIRST_DAY + timedelta(days=90))

    assert collect_sorted_tuples(changes) == [
        (1, 1, 11, "update", 3, 0, 0, 0, 0),
        (2, 1, 11, "update", 0, 3, 0, 3, 1),
    ]


def test_score_upserts_handle_out_of_order_and_replayed_batches(spark, tmp_path):
    batches = [
        [
            (1, 1, 10, 0.5, 2.0, None),
            (1, 1, 11, 0.5, 4.0, None),
            (1, 1, 12, 1.0, 30.0, None),
        ],
        [(2, 1, 10, 0.5, 6.0, None), (2, 1, 11, None, 9.0, None)],
    ]
    for i, ordered_batches in enumerate(permutations(batches)):
        table = CurrentForecasts(spark, str(tmp_path / str(i)))
        for batch in [*ordered_batches, ordered_batches[0]]:
            table.merge(make_scores_df(spark, batch))
        assert collect_sorted_tuples(table.read()) == [
            (1, 10, 2, 3.0),
            (1, 11, 1, 2.0),
            (1, 12, 1, 20.0),
        ]

    table.merge(make_scores_df(spark, [(2, 1, 10, 0.5, 1.0, None)]))
    assert collect_sorted_tuples(table.read())[0] == (1, 10, 2, 0.5)


def test_refresh_backfills_late_sales_for_temporarily_unrequested_pair(spark, tmp_path):
    sales = make_sales_df(
        spark, [sale(0, 1, 10, 3.0), sale(1, 1, 11, 1.0), sale(0, 1, 10, 4.0, day=80)]
    )
    all_requests = make_requests_df(spark, [(0, 1, 10), (1, 1, 11)])
    table = HistoryTable(spark, str(tmp_path))
    table.rebuild(sales, all_requests, FIRST_DAY + timedelta(days=70))
    for day, requests in (
        (85, all_requests.filter("item_id = 11")),
        (90, all_requests),
    ):
        table.refresh(sales, requests, FIRST_DAY + timedelta(days=day))
        assert_same_rows(
            table.read(), build_history_rows(DemandInputs.of(sales, requests))
        )


def test_small_batches_preserve_existing_files_until_compaction_and_expiry(
    spark, tmp_path
):
    forecasts = CurrentForecasts(spark, str(tmp_path))
    snapshots = []
    for month in range(12):
        forecasts.merge(
            make_scores_df(spark, [(month, 1, min(month, 2), 1.0, float(month), None)])
        )
        snapshots.append(forecasts.table.live_folders())
    assert (
        list(map(len, snapshots)) == [1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5]
        and snapshots[0][0] in snapshots[6]
    )
    assert sorted(map(str, (tmp_path / "data").iterdir())) == sorted(snapshots[-1])
    assert collect_sorted_tuples(forecasts.read()) == [
        (1, 0, 0, 0.0),
        (1, 1, 1, 1.0),
        (1, 2, 11, 11.0),
    ]
