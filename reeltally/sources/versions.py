"""Versioned Parquet tables with one folder per version, visible only once committed."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.filesystem import join_path, exists, list_committed_versions
from reeltally.sources.parquet_files import SUCCESS_MARKER, overwrite_parquet


@dataclass(frozen=True)
class VersionStore:
    """Table versions stored at ``<path>/<key>=<version>``. Supports one writer at a time.

    An interrupted write is invisible to readers, and writing that version again overwrites it.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str = "version"

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return list_committed_versions(self.spark, self.path, self.key, SUCCESS_MARKER)

    def run_from(self, start: int) -> list[int]:
        """Return the committed versions from `start` onward, assuming there are no gaps.

        Uses exponential search on the success markers to avoid listing folders.
        """

        def is_missing(version: int) -> bool:
            return not exists(
                self.spark, join_path(self._folder(version), SUCCESS_MARKER)
            )

        bound = 1
        while not is_missing(start + bound - 1):
            bound *= 2
        n_versions = bisect_left(
            range(start, start + bound - 1), True, bound // 2, key=is_missing
        )
        return list(range(start, start + n_versions))

    def write(self, df: DataFrame, version: int) -> None:
        """Write `df` as the given version."""
        overwrite_parquet(df, self._folder(version))

    def add(self, df: DataFrame) -> int:
        """Write `df` as the next version, starting at 1, and return the version number."""
        version = max(self.numbers(), default=0) + 1
        self.write(df, version)
        return version

    def read(self, versions: list[int]) -> DataFrame:
        """Read the given versions, with each row's version number in the `key` column."""
        schema = f"{self.schema}, {self.key} int"
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions))

    def read_all(self) -> DataFrame:
        """Read all committed versions."""
        return self.read(self.numbers())

    def latest(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read(self.numbers()[-1:]).drop(self.key)

    def _folder(self, version: int) -> str:
        return join_path(self.path, f"{self.key}={version}")
