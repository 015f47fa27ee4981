"""Tests for ingestion job output and rerun behavior."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reeltally.jobs import ingest
from reeltally.operators.cleaning import clean_ratings
from reeltally.sources import csv_files
from reeltally.sources.line_archive import write_csv_with_header
from reeltally.sources.parquet_files import read_ratings_parquet
from reeltally.sources.warehouse import PARQUET_TABLE, TEXT_TABLE, Warehouse
from tests.support import (
    build_line_archive_rows,
    to_multiset,
    create_df,
    read_output_lines,
    write_lines,
)

HEADER = csv_files.RATINGS_CSV.header

# Synthetic CSV lines with data quality issues.
VALID_LINES = [
    "1,10,0.5,100",
    "1,10,0.5,100",
    " 1 , 11 , 5 ,",
    "3,16,3.7,oops",
    "5,22,2.0,110,extra",
]
INVALID_LINES = [
    ",12,3.0,102",
    "2,,3.0,103",
    "2,14,0.4,105",
    "2,15,5.1,106",
    "4,20,NaN,109",
    HEADER,
]
CLEANED_LINES = ["1,10,0.5", "1,10,0.5", "1,11,5.0", "3,16,3.7", "5,22,2.0"]


@pytest.fixture
def raw(tmp_path):
    write_lines(
        tmp_path / "it's raw" / "a.csv", [HEADER, *VALID_LINES[:2], "", *INVALID_LINES]
    )
    return write_lines(
        tmp_path / "it's raw" / "b.csv", [HEADER, "  ", *VALID_LINES[2:]]
    )


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_cleaning_writes_headerless_csv_and_is_idempotent(spark, raw, tmp_path):
    ingest.clean_files(spark, raw, f"{tmp_path}/once")
    ingest.clean_files(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert (
        read_output_lines(tmp_path / "once")
        == read_output_lines(tmp_path / "twice")
        == CLEANED_LINES
    )


def test_cleaning_fails_if_target_exists(spark, raw, tmp_path):
    target = write_lines(tmp_path / "target" / "part-0", ["precious"])
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.clean_files(spark, raw, target)
    assert read_output_lines(target) == ["precious"]


def test_rating_bounds_are_configurable_and_inclusive(spark):
    ratings = create_df(
        spark, "ratings", [(1, 2, rating, None) for rating in (3.6, 3.7, 4.1, 4.2)]
    )
    assert clean_ratings(ratings, lo=3.7, hi=4.1).count() == 2


def test_conversion_overwrites_target_with_snappy_parquet(spark, raw, tmp_path):
    target = tmp_path / "parquet"
    for _ in range(2):
        parquet_df = ingest.csv_to_parquet(spark, raw, str(target))
    assert parquet_df.count() == len(VALID_LINES) + len(INVALID_LINES)
    for file in target.glob("part-*"):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    columns = ["rating", "movie_id"]
    csv_df = csv_files.read_ratings_csv(spark, raw, columns)
    assert csv_df.columns == columns
    assert to_multiset(csv_df) == to_multiset(
        read_ratings_parquet(spark, str(target), columns)
    )


@pytest.mark.parametrize("target", [".", "it's raw", "it's raw/a.csv"])
def test_conversion_does_not_overwrite_unmanaged_files(spark, raw, tmp_path, target):
    with pytest.raises(FileExistsError, match="no job wrote"):
        ingest.csv_to_parquet(spark, raw, str(tmp_path / target))
    assert len(list(tmp_path.rglob("*.csv"))) == 2


def test_storage_sizes_count_only_data_files(spark, raw, tmp_path):
    ingest.csv_to_parquet(spark, raw, f"{tmp_path}/parquet")
    sizes = ingest.measure_storage(spark, raw, f"{tmp_path}/parquet").first()
    for pattern, megabytes in {
        "*.csv": sizes.csv_mb,
        "*.parquet": sizes.parquet_mb,
    }.items():
        assert (
            megabytes
            == sum(file.stat().st_size for file in tmp_path.rglob(pattern)) / 1e6
        )


def test_warehouse_load_is_idempotent_and_picks_up_new_files(
    spark, raw, database, tmp_path
):
    first_load = to_multiset(ingest.load_warehouse(spark, database, raw))
    assert to_multiset(ingest.load_warehouse(spark, database, raw)) == first_load
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables(database)
    }
    assert (table_types[TEXT_TABLE], table_types[PARQUET_TABLE]) == (
        "EXTERNAL",
        "MANAGED",
    )
    assert spark.catalog.currentDatabase() == "default"

    write_lines(tmp_path / raw / "c.csv", [HEADER, "9,9,9,9"])
    counts = ingest.load_warehouse(spark, database, raw).select("n_rows").distinct()
    assert to_multiset(counts) == to_multiset(
        [(len(VALID_LINES) + len(INVALID_LINES) + 1,)]
    )


def test_warehouse_load_overwrites_orphaned_table_files(spark, raw, database, tmp_path):
    location = f"{tmp_path}/ware house%20"
    previous_load = to_multiset(
        ingest.load_warehouse(spark, f"{database}_before", raw, location)
    )
    assert (
        to_multiset(ingest.load_warehouse(spark, database, raw, location))
        == previous_load
    )


def test_warehouse_resolves_relative_paths_like_file_readers(
    spark, raw, database, tmp_path
):
    location = os.path.relpath(tmp_path / "warehouse")
    result_df = ingest.load_warehouse(spark, database, os.path.relpath(raw), location)
    assert result_df.first().n_rows == len(VALID_LINES) + len(INVALID_LINES)
    assert (tmp_path / "warehouse" / PARQUET_TABLE).is_dir()
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest.load_warehouse(spark, database, "nowhere")


def test_warehouse_rejects_invalid_database_name(spark):
    with pytest.raises(ValueError, match="valid database"):
        Warehouse(spark, "a` CASCADE").create()


def test_unpacking_line_archive_preserves_first_line_of_each_file(spark, tmp_path):
    files = {
        "a": [HEADER, *(f"{n},1,1,1" for n in range(20))],
        "b": ["20,1,1,1", "21,1,1,1"],
    }
    lines = create_df(
        spark, "rating_lines", build_line_archive_rows(files | {"c": ["", "22,1,1,1"]})
    )
    write_csv_with_header(lines.repartition(5), str(tmp_path), HEADER)
    header_skipped_df = csv_files.read_ratings_csv(spark, str(tmp_path), ["user_id"])
    lenient_df = (
        csv_files.read_raw_ratings(spark, str(tmp_path)).select("user_id").dropna()
    )
    assert to_multiset(header_skipped_df) == to_multiset(zip([*range(20), 21, 22]))
    assert to_multiset(lenient_df) == to_multiset(zip(range(23)))


def test_links_reader_maps_columns_by_position_and_keeps_leading_zeros(spark, tmp_path):
    folder = write_lines(
        tmp_path / "links.csv", ["id,other,names", "1,007,042", "2,008,", "3"]
    )
    assert to_multiset(csv_files.read_links_csv(spark, folder)) == to_multiset(
        [(1, "007", "042"), (2, "008", None), (3, None, None)]
    )


def test_catalog_upsert_is_idempotent(spark, tmp_path):
    existing_rows = [(1, "Kept", None), (2, "Old", "Drama"), (3, None, None)]
    export_df = create_df(
        spark, "movies", [(2, "Old", None), (3, None, None), (4, "New", "War")]
    )
    ingest.write_catalog(create_df(spark, "movies", existing_rows), str(tmp_path))
    merged = sorted(ingest.upsert_catalog(export_df, str(tmp_path)).collect())
    assert [row.outcome for row in merged] == [
        "unchanged",
        "updated",
        "unchanged",
        "inserted",
    ]
    rerun_df = ingest.upsert_catalog(export_df, str(tmp_path))
    assert to_multiset(rerun_df) == to_multiset(
        (*row[:3], "unchanged") for row in merged
    )
