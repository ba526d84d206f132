"""Tests for reading and ingesting raw CSV files. All lines are synthetic, and some are deliberately malformed."""

import gzip

import pytest

from shelfcast.plans.ingest import (
    audit_sales_load,
    ingest_requests_csv,
    ingest_sales_csv,
)
from shelfcast.sources.csv_files import (
    REQUESTS_LAYOUT,
    SALES_LAYOUT,
    CsvLines,
    read_complete_records,
    read_records,
)
from shelfcast.sources.storage import list_names, get_checkpoint_folder
from shelfcast.sources.tables import read_requests
from tests.support.folders import REQUESTS_HEADER, SALES_HEADER, write_lines
from tests.support.frames import executed_plan, collect_sorted_tuples


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    for shop, length in ((1, 900), (2, 40), (3, 3)):
        write_lines(
            tmp_path / f"{shop}.csv",
            REQUESTS_HEADER,
            *(f"{line_no},{shop},5" for line_no in range(2, length)),
        )
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8

    records = CsvLines.read(spark, str(tmp_path), REQUESTS_LAYOUT).records().collect()

    assert len(records) == 898 + 38 + 1
    assert all(
        row.line_no == row.id and row.file_id.endswith(f"/{row.shop_id}.csv")
        for row in records
    )
    assert sorted(
        read_records(spark, str(tmp_path), REQUESTS_LAYOUT).collect()
    ) == sorted(row[:2] + row[3:] for row in records)


def test_padded_and_quoted_header_names_determine_field_order(spark, tmp_path):
    folder = write_lines(tmp_path / "a.csv", ' Item_Id ,"ID",\tshop_id', "30,1,20")
    assert collect_sorted_tuples(read_requests(spark, folder)) == [(1, 20, 30)]
    assert collect_sorted_tuples(
        read_complete_records(spark, folder, REQUESTS_LAYOUT)
    ) == [(1, 20, 30)]


def test_rejects_files_with_inconsistent_field_order(spark, tmp_path):
    write_lines(tmp_path / "a.csv", REQUESTS_HEADER, "1,20,30")
    folder = write_lines(tmp_path / "b.csv", "ID,item_id,shop_id", "2,30,20")
    with pytest.raises(ValueError, match="must order their fields"):
        read_complete_records(spark, folder, REQUESTS_LAYOUT).collect()


def test_rejects_files_with_unexpected_header(spark, tmp_path):
    with pytest.raises(ValueError, match="has the header"):
        CsvLines.read(
            spark,
            write_lines(tmp_path / "a.csv", REQUESTS_HEADER, "1,2,3"),
            SALES_LAYOUT,
        )


def test_reads_gzip_files_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"\ufeff{REQUESTS_HEADER}\r\n1,2,3\r\n4,5,6".encode())
    )
    assert collect_sorted_tuples(read_requests(spark, str(tmp_path))) == [
        (1, 2, 3),
        (4, 5, 6),
    ]


def test_skips_only_first_header_and_blank_lines(spark, tmp_path):
    folder = write_lines(
        tmp_path / "a.csv",
        REQUESTS_HEADER,
        "",
        "  ",
        REQUESTS_HEADER,
        "1,2",
        "2,3,4,",
        '3,"4",5.9',
    )
    assert collect_sorted_tuples(read_requests(spark, folder)) == [
        (None, None, None),
        (None, None, None),
        (1, 2, None),
        (3, 4, 5),
    ]


def test_each_line_is_parsed_once_regardless_of_downstream_filters(spark, tmp_path):
    folder = write_lines(tmp_path / "a.csv", SALES_HEADER, "x,1,2,3,4,5")
    plan = executed_plan(
        read_complete_records(spark, folder, SALES_LAYOUT).filter(
            "item_price > 0 AND shop_id > 0"
        )
    )
    assert plan.count("from_csv(") == 1
    assert "Exchange" not in plan


def test_ingest_overwrites_existing_table(spark, tmp_path):
    table_path = str(tmp_path / "table")
    first_dir = write_lines(tmp_path / "first" / "a.csv", SALES_HEADER, "old,1,1,1,1,1")
    second_dir = write_lines(
        tmp_path / "second" / "a.csv",
        SALES_HEADER,
        "x,1,1,1,-1,1",
        " new ,2.9,3,4,0,-1",
    )
    ingest_sales_csv(spark, first_dir, table_path)
    ingest_sales_csv(spark, second_dir, table_path)
    assert collect_sorted_tuples(spark.read.parquet(table_path).drop("file_id")) == [
        (3, " new ", 2, 3, 4, 0.0, -1.0)
    ]


def test_only_complete_requests_are_loaded(spark, tmp_path):
    folder = write_lines(
        tmp_path / "raw" / "a.csv", REQUESTS_HEADER, "1,2,3", ",2,3", "1,2,3"
    )
    loaded_df = ingest_requests_csv(spark, folder, str(tmp_path / "table"))
    assert collect_sorted_tuples(loaded_df.drop("file_id")) == [
        (2, 1, 2, 3),
        (4, 1, 2, 3),
    ]


def test_rejected_records_are_quarantined_with_first_failed_rule(spark, tmp_path):
    lines = ["x,1,1,1,5,1", "x,1,abc,1,-5,1", "x,1,1,1,-5,2000", "x,1,1,1,5,2000"]
    csv_lines = CsvLines.read(
        spark,
        write_lines(tmp_path / "raw" / "a.csv", SALES_HEADER, *lines),
        SALES_LAYOUT,
    )

    counts = audit_sales_load(csv_lines, str(tmp_path / "quarantine"))

    assert collect_sorted_tuples(counts.drop("file_id")) == [(4, 1, 1, 1, 1)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("file_id")
    ) == [
        (3, lines[1], "incomplete"),
        (4, lines[2], "bad_price"),
        (5, lines[3], "bad_units"),
    ]


def test_ingest_drops_reordered_mid_file_header_and_cleans_up_temp_files(
    spark, tmp_path
):
    folder = write_lines(
        tmp_path / "raw" / "a.csv",
        REQUESTS_HEADER,
        "1,2,3",
        "item_id,shop_id,ID",
        "4,5,6",
    )
    temp_files_before = list_names(spark, f"{get_checkpoint_folder(spark)}/shelfcast-*")
    loaded_df = ingest_requests_csv(spark, folder, str(tmp_path / "table"))
    assert collect_sorted_tuples(loaded_df.drop("file_id")) == [
        (2, 1, 2, 3),
        (4, 4, 5, 6),
    ]
    assert (
        list_names(spark, f"{get_checkpoint_folder(spark)}/shelfcast-*")
        == temp_files_before
    )
