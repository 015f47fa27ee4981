"""The ratings warehouse: tables registered in the session catalog for SQL access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.csv_files import RATINGS_CSV
from reeltally.sources.filesystem import qualify_path, join_path, exists, is_empty
from reeltally.sources.scratch import create_scratch_folder

TEXT_TABLE = "ratings_text"
CSV_VIEW = "ratings_csv"
PARQUET_TABLE = "ratings_parquet"


@dataclass(frozen=True)
class Warehouse:
    """A catalog database. Uses qualified names to avoid changing the session's current database."""

    spark: SparkSession
    database: str

    def create(self, location: str | None = None) -> None:
        """Create the database if it is missing, at `location` or in the default warehouse."""
        location_clause = self._location(location) if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} {location_clause}"
        )

    def table(self, name: str) -> DataFrame:
        """Return a table or view from this database."""
        return self.spark.table(self._qualified(name))

    def register_csv(self, folder: str) -> None:
        """Register `TEXT_TABLE` over rating CSVs with headers, and `CSV_VIEW` as its typed view.

        The table is external: its files are not copied, and dropping it does not delete them.
        """
        if not exists(self.spark, folder):
            raise FileNotFoundError(f"No rating files at {folder}")
        qualified_name = self._qualified(TEXT_TABLE)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} (line_text string) "
            f"USING text OPTIONS (recursiveFileLookup 'true') {self._location(folder)}"
        )
        self.spark.sql(f"ALTER TABLE {qualified_name} SET {self._location(folder)}")
        self.spark.catalog.refreshTable(qualified_name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(CSV_VIEW)} AS {RATINGS_CSV.rows_sql(qualified_name)}"
        )

    def load_parquet(self) -> None:
        """Create the managed `PARQUET_TABLE` if it is missing, and overwrite it from `CSV_VIEW`."""
        self.replace_table(PARQUET_TABLE, self.table(CSV_VIEW))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a managed Parquet table with `df`, creating it if missing, and return it.

        A session without a metastore loses its table metadata but leaves the data files, and Spark
        cannot create a managed table over them. In that case, re-register the existing location.
        """
        qualified_name = self._qualified(name)
        table_path = join_path(
            unquote(self.spark.catalog.getDatabase(self.database).locationUri), name
        )
        location_clause = (
            "" if is_empty(self.spark, table_path) else self._location(table_path)
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({df.schema.toDDL()}) USING parquet {location_clause}"
        )
        df.write.insertInto(qualified_name, overwrite=True)
        return self.table(name)

    def _location(self, folder: str) -> str:
        """Build an absolute LOCATION clause, as SQL resolves relative paths under the warehouse."""
        return f"LOCATION {_quote_literal(qualify_path(self.spark, folder))}"

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in scratch space, yield its name, and drop it on exit."""
    name = f"reeltally_{uuid.uuid4().hex}"
    Warehouse(spark, name).create(create_scratch_folder(spark, "warehouse"))
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, flags=re.ASCII):
        raise ValueError(f"Not a valid database or table name: {name!r}")
    return f"`{name}`"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
