"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are written there so that they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import is_local
from reeltally.sources.filesystem import join_path, create_temp_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def resolve_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, and set it on the SparkContext if none is set.

    The setting is optional only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = _create_unique_folder(spark, f"file://{tempfile.gettempdir()}", "local")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted on application exit."""
    return _create_unique_folder(spark, resolve_checkpoint_root(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch space and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the planner
    accurate size statistics.
    """
    return Workspace().store(df)


class Workspace:
    """Context manager that tracks a job's scratch tables and deletes any that remain on exit."""

    def __init__(self) -> None:
        self._removers: dict[DataFrame, Callable[[], None]] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.free(*self.tables())

    def tables(self) -> list[DataFrame]:
        """Return the currently tracked tables."""
        return list(self._removers)

    def store(self, df: DataFrame) -> DataFrame:
        """Like `materialize`, but the table is tracked by this workspace and deleted when freed."""
        spark = df.sparkSession
        folder = _generate_unique_path(resolve_checkpoint_root(spark), "rows")
        cleanup = create_temp_folder(spark, folder)
        df.write.parquet(join_path(folder, "table"))
        table = spark.read.schema(df.schema).parquet(join_path(folder, "table"))
        self._removers[table] = cleanup
        return table

    def supersede(self, old_table: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize `df`, which may depend on `old_table`, then delete `old_table`."""
        new_table = self.store(df)
        self.free(old_table)
        return new_table

    def keep(self, table: DataFrame) -> DataFrame:
        """Stop tracking a table so that it isn't deleted when the workspace exits."""
        del self._removers[table]
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables stored by this workspace."""
        for table in tables:
            self._removers.pop(table)()


def _create_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = _generate_unique_path(parent, label)
    create_temp_folder(spark, folder)
    return folder


def _generate_unique_path(parent: str, label: str) -> str:
    return join_path(parent, f"reeltally-{label}-{uuid.uuid4().hex}")
