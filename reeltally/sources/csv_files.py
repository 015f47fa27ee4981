"""CSV formats for ratings, the movie catalog and the link table.

Parsing is permissive: malformed fields become null and extra fields are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.csv_fields import float_sql, integer_sql, split_sql
from reeltally.sources.filesystem import check_replaceable

CLEANED_SCHEMA = "user_id bigint, movie_id bigint, rating float"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV header, quoting style and the SQL expressions that parse fields into typed columns.

    `line` is a SQL expression selecting the part of ``line_text`` to parse.
    """

    header: str
    quoted: bool
    columns: dict[str, str]
    line: str = "line_text"

    def read(
        self, spark: SparkSession, path: str, skip_header: bool = True
    ) -> DataFrame:
        """Read typed rows from a file, or recursively from a folder, skipping blank lines."""
        lines = spark.read.text(path, recursiveFileLookup=True).toDF("line_text")
        return spark.sql(self.rows_sql("{files}", skip_header), files=lines)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``line_text`` and append the typed columns to `lines`."""
        split_exprs, field_exprs, typed_exprs = self._select_lists()
        return (
            lines.selectExpr(*split_exprs)
            .selectExpr(*field_exprs)
            .selectExpr(*lines.columns, *typed_exprs)
        )

    def rows_sql(self, source_table: str, skip_header: bool = True) -> str:
        """Build a query that parses ``line_text`` from a `source_table` backed by text files."""
        lines_sql = _skip_headers_sql(source_table) if skip_header else source_table
        query = f"SELECT line_text FROM {lines_sql} WHERE trim({self.line}) != ''"
        for select_list in self._select_lists():
            query = f"SELECT {', '.join(select_list)} FROM ({query})"
        return query

    def _select_lists(self) -> list[list[str]]:
        """Return the projections that split a line, name its fields and cast them.

        The split is wrapped in ``explode`` so that downstream filters can't each re-evaluate it.
        """
        names = self.header.split(",")
        return [
            [
                "*",
                f"explode(array({split_sql(self.line, len(names), self.quoted)})) AS fields",
            ],
            [
                "*",
                *(
                    f"nullif(get(fields, {i}), '') AS `{name}`"
                    for i, name in enumerate(names)
                ),
            ],
            [f"{sql} AS {name}" for name, sql in self.columns.items()],
        ]


def _skip_headers_sql(source_table: str) -> str:
    """Build a subquery that drops the first line of each file.

    Text files have no line numbers, so an extra scan finds the first lines without parsing them.
    The broadcast holds only one row id per file.
    """
    numbered_lines_sql = (
        "(SELECT line_text, monotonically_increasing_id() AS number, input_file_name() AS file, "
        f"input_file_block_start() AS block_start FROM {source_table})"
    )
    header_ids_sql = f"(SELECT min(number) AS number FROM {numbered_lines_sql} WHERE block_start = 0 GROUP BY file)"
    return (
        f"(SELECT /*+ BROADCAST(firsts) */ line_text FROM {numbered_lines_sql} AS all_lines "
        f"LEFT ANTI JOIN {header_ids_sql} AS firsts USING (number))"
    )


# The three export formats. Headers match the source files exactly.
RATINGS_CSV = CsvFormat(
    header="userId,movieId,rating,timestamp",
    quoted=False,
    columns={
        "user_id": integer_sql("userId"),
        "movie_id": integer_sql("movieId"),
        "rating": float_sql("rating"),
        "ts": integer_sql("timestamp"),
    },
)
MOVIES_CSV = CsvFormat(
    header="movieId,title,genres",
    quoted=True,
    columns={"movie_id": integer_sql("movieId"), "title": "title", "genres": "genres"},
)
LINKS_CSV = CsvFormat(
    header="movieId,registryId,externalId",
    quoted=False,
    columns={
        "movie_id": integer_sql("movieId"),
        "registry_id": "registryId",
        "external_id": "externalId",
    },
    line=r"btrim(line_text, ' \t')",
)


def read_raw_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read every non-blank line of the rating files. Headers are parsed as all-null rows."""
    return RATINGS_CSV.read(spark, path, skip_header=False)


def read_ratings_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read rating files that have a header, optionally selecting a subset of columns."""
    return RATINGS_CSV.read(spark, path).select(*(columns or ["*"]))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read movie catalog files. Titles may contain commas and quotes."""
    return MOVIES_CSV.read(spark, path)


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read link files by column position. External ids stay strings to preserve leading zeros."""
    return LINKS_CSV.read(spark, path)


def write_cleaned(ratings: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write cleaned ratings as headerless CSV. Fails if `path` exists, unless `overwrite` is set."""
    if overwrite:
        check_replaceable(ratings.sparkSession, path)
    mode = "overwrite" if overwrite else "errorifexists"
    ratings.select("user_id", "movie_id", "rating").write.csv(path, mode=mode)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read the ratings written by `write_cleaned`."""
    return spark.read.schema(CLEANED_SCHEMA).csv(path)
