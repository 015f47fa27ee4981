"""Restore raw exports that were archived as a table with one row per line.

The table has ``line_id``, ``file_name``, ``line_no`` (1-based) and ``line_text``. It is written back
to text files for jobs that read from folders. Each task writes its own input partition, so there is
no shuffle or sort, regardless of the size of the original files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, monotonically_increasing_id, when

from reeltally.functions.csv_fields import is_blank
from reeltally.session import run_concurrently
from reeltally.sources.filesystem import join_path

# `monotonically_increasing_id` starts each partition's ids at a multiple of this value.
_IDS_PER_PARTITION = 2**33


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and the first line of each file."""
    return lines.where((col("line_no") != 1) & ~is_blank(col("line_text")))


def write_raw_lines(lines: DataFrame, folder: str) -> None:
    """Write all lines unchanged to a new `folder`, preserving the export's size in bytes."""
    lines.select("line_text").write.text(folder)


def write_csv_with_header(lines: DataFrame, folder: str, header: str) -> None:
    """Write the export to a new `folder` as CSV files that each start with `header`.

    A first line that doesn't match `header` is written to its own file so that it remains a first
    line: readers that skip headers still skip it, and other readers still see it.
    """
    text = col("line_text")
    is_first_line = col("line_no") == 1
    is_partition_start = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    body = lines.where(~is_first_line).select(
        concat_ws("\n", when(is_partition_start, header), text)
    )
    mismatched_headers = lines.where(is_first_line & (text != header)).select(text)
    run_concurrently(
        lines.sparkSession,
        lambda: body.write.option("maxRecordsPerFile", 0).text(
            join_path(folder, "body")
        ),
        lambda: mismatched_headers.write.option("maxRecordsPerFile", 1).text(
            join_path(folder, "first_lines")
        ),
    )
