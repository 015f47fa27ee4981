"""Parsing of release years and genre lists from the movie catalog's string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, pmod, regexp_extract, split

# Catalog formats: a year in parentheses, pipe-delimited genres, and the no-genres placeholder.
YEAR_PATTERN = r"\(([0-9]{4})\)"
GENRE_SEPARATOR_PATTERN = r"\|"
NO_GENRES = "(no genres listed)"


def extract_release_year(title: Column) -> Column:
    """Extract the first four-digit year in parentheses anywhere in the title, or null if absent."""
    return nullif(regexp_extract(title, YEAR_PATTERN, 1), lit("")).cast("int")


def floor_to_decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - pmod(year, 10)


def split_genres(genres: Column) -> Column:
    """Split a genre list without normalizing it, preserving duplicate and empty entries."""
    return split(genres, GENRE_SEPARATOR_PATTERN)
