"""CSV line splitting and strict field type casting.

Spark's CSV reader fails on very wide lines, drops tab-only lines, parses ``NaN`` and ``4f`` as
numbers and rejects padded integers, so lines are read as text and parsed here instead. The
expressions are SQL strings so that DataFrames and catalog views share one definition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def split_sql(line: str, n_fields: int, quoted: bool) -> str:
    """Return SQL that splits a line into an array starting with its first `n_fields` fields.

    Lines with fewer fields yield shorter arrays. If `quoted` is true, quoted fields may contain
    commas, and doubled quotes are unescaped.
    """
    if not quoted:
        return f"split({line}, ',', {n_fields + 1})"
    fields = f"slice(regexp_extract_all(',' || {line}, r'{_FIELD_PATTERN}', 1), 1, {n_fields})"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform({fields}, field -> if(field LIKE '"%"', {unquoted}, field))"""


def integer_sql(field: str) -> str:
    """Return SQL that casts a string field to a 64-bit integer, or null if invalid."""
    return f"CASE WHEN `{field}` RLIKE r'{_INTEGER_PATTERN}' THEN try_cast(`{field}` AS BIGINT) END"


def float_sql(field: str) -> str:
    """Return SQL that casts a string field to a finite float, or null if invalid."""
    cast_expr = f"try_cast(`{field}` AS FLOAT)"
    return (
        f"CASE WHEN `{field}` RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < float('Infinity') "
        f"THEN {cast_expr} END"
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""
