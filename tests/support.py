"""Helpers shared by the tests."""

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reeltally.session import session_settings
from reeltally.settings import MAX_ROWS_PER_KEY, SEARCH_BLOCK_SIZE
from reeltally.sources.tables import SCHEMAS, table_path

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Lower the thresholds so that a few thousand rows exercise the code paths meant for a large cluster.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_ROWS_PER_KEY: "40",
    SEARCH_BLOCK_SIZE: "16",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def get_dataset_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from rows. `schema` is a DDL string or the name of an input table."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows using `create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def build_line_archive_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build line archive rows from a mapping of file names to lines."""
    records = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [(line_id, *record) for line_id, record in enumerate(records, start=1)]


def payload(user_id, movie_id, rating, ts) -> str:
    """Serialize a rating event to its JSON wire format."""
    return json.dumps(
        {"userId": user_id, "movieId": movie_id, "rating": rating, "timestamp": ts}
    )


def utc_datetime(seconds: float) -> datetime:
    """Convert a Unix timestamp to a UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def read_output_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of all Spark part files under `folder`."""
    files = Path(folder).rglob("part-*")
    return sorted(
        line for file in files for line in file.read_text("utf-8").split("\n")[:-1]
    )


def run_concurrently(
    spark: SparkSession,
    queries: Iterable[Callable],
    data_dir: str,
    settings: dict[str, str],
) -> dict[Callable, Future]:
    """Run queries concurrently to completion. Each future holds an Arrow table or an exception."""
    with session_settings(spark, settings), ThreadPoolExecutor(max_workers=6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a tolerance for doubles."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_float64(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), (
                name,
                _find_first_mismatch(actual_col, expected_col),
            )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total size of the shuffle files it leaves on a local session's disk."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    job()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def generate_sparse_ratings(spark: SparkSession, n_users: int) -> DataFrame:
    """Generate two ratings per user, spread over only 200 movies."""
    return spark.range(2 * n_users).selectExpr(
        "id div 2 AS user_id",
        "pmod(xxhash64(id), 200) AS movie_id",
        "float(1 + pmod(hash(id), 5)) AS rating",
    )


def _find_first_mismatch(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> tuple:
    return next(
        pair
        for pair in zip(actual.to_pylist(), expected.to_pylist())
        if pair[0] != pair[1]
    )
