"""Tests for batch job output, run resumption and the CLI."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast import cli
from shelfcast.rows import create_local_df
from shelfcast.settings import QUICK_MODELS
from shelfcast.sources.storage import replace_table
from shelfcast.streaming.demand import MonthlySalesStream
from tests.support.folders import (
    REQUESTS_HEADER,
    SALES_HEADER,
    make_synthetic_demand,
    sale,
    write_lines,
    write_table,
)
from tests.support.frames import collect_sorted_tuples

TINY_MODEL_SETTINGS = QUICK_MODELS.override(max_rounds=2)


def read_parts_in_order(table_dir: Path) -> pa.Table:
    return pa.concat_tables(
        pq.ParquetFile(part).read() for part in sorted(table_dir.glob("part-*.parquet"))
    )


@pytest.fixture
def raw(tmp_path):
    sales, requests = make_synthetic_demand(months=6)
    request_lines = [",".join(map(str, row)) for row in requests]
    return (
        write_lines(
            tmp_path / "sales" / "a.csv",
            SALES_HEADER,
            *(",".join(map(str, row[:6])) for row in sales),
        ),
        write_lines(
            tmp_path / "requests" / "a.csv", REQUESTS_HEADER, *request_lines, "900,,1"
        ),
    )


@pytest.mark.parametrize("write", [replace_table])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for wrong_path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write(
                create_local_df(spark, [], "id bigint, item_cnt_month double"),
                str(wrong_path),
            )
    assert notes_path.read_text() == "keep me"


@pytest.mark.parametrize(
    "name", ["month=1/a.csv", "year=1/month=1/a.csv", "a=b.csv", "part-0.csv"]
)
def test_replace_table_refuses_to_overwrite_raw_files_in_table_like_layout(
    spark, tmp_path, name
):
    write_lines(tmp_path / name, "keep me")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))


def test_replace_table_refuses_to_overwrite_its_input(spark, tmp_path):
    stored_df = replace_table(spark.range(3), str(tmp_path))
    with pytest.raises(FileExistsError, match="an input"):
        replace_table(stored_df.filter("id > 0"), str(tmp_path))


def test_cli_stream_monthly_processes_landing_directory(spark, tmp_path):
    write_table(
        tmp_path / "landing" / "a.parquet", "daily_sales", [sale(0, 1, 10, 2.0)]
    )
    cli.main(
        [
            "stream-monthly",
            f"--landing={tmp_path / 'landing'}",
            f"--output={tmp_path / 'out'}",
        ]
    )
    assert collect_sorted_tuples(
        MonthlySalesStream(str(tmp_path / "out")).read(spark)
    ) == [(0, 1, 10, 2.0, 10.0)]
