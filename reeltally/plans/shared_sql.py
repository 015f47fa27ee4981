"""Shared DuckDB SQL CTEs and expressions used to build the expected-result queries."""


def with_ctes(*ctes: str) -> str:
    """Build a WITH clause from the given CTEs."""
    return "WITH RECURSIVE " + ",".join(ctes)


def csv_integer(field: str) -> str:
    """Return SQL that parses a CSV field as a 64-bit integer, or null if it is invalid."""
    return f"if(regexp_full_match({field}, ' *[+-]?[0-9]+ *'), try_cast({field} AS BIGINT), NULL)"


def json_field(document: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts a JSON field as `sql_type`, or null on a type mismatch."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "FLOAT": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }[sql_type]
    value = f"try_cast(json_extract_string({document}, '$.{path}') AS {sql_type})"
    return f"if(json_type({document}, '$.{path}') IN ({json_types}), {value}, NULL)"


def utc_date(ts: str) -> str:
    """Return SQL that converts a Unix timestamp to a UTC date."""
    return f"(DATE '1970-01-01' + floor({ts} / 86400)::INT)"


def tumbling_window_start(ts: str, seconds: int | str = 12) -> str:
    """Return SQL for the start of the epoch-aligned tumbling window containing a Unix timestamp."""
    return f"(floor({ts} / {seconds})::BIGINT * {seconds})"


IS_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0"
IS_DATA_LINE = "line_no <> 1 AND trim(line_text, ' ') <> ''"

HISTORY = f"""
history AS (
    SELECT *, if(isfinite(rating), rating::DOUBLE, NULL) AS stars, {utc_date("ts")} AS rating_date
    FROM ratings
),
counted AS (SELECT * FROM history WHERE stars IS NOT NULL)
"""

CATALOG = r"""
movie_years AS (
    SELECT movie_id, title,
           try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT) AS release_year,
           release_year // 10 * 10 AS release_decade
    FROM movies
),
covered_years AS (SELECT * FROM movie_years WHERE release_year BETWEEN 1920 AND 2015),
movie_genres AS (
    SELECT * FROM (
        SELECT movie_id, generate_subscripts(pieces, 1)::INT AS genre_no, unnest(pieces) AS genre
        FROM (SELECT movie_id, string_split(genres, '|') AS pieces FROM movies)
    ) WHERE genre <> '(no genres listed)'
)
"""

PARSED_LINES = rf"""
parsed_lines AS (
    SELECT * EXCLUDE (fields),
           {csv_integer("fields[1]")} AS user_id,
           {csv_integer("fields[2]")} AS movie_id,
           if(regexp_full_match(fields[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(fields[3] AS FLOAT)), try_cast(fields[3] AS FLOAT), NULL)
               AS rating,
           {csv_integer("fields[4]")} AS ts
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM rating_lines)
)
"""


def decoded_events_cte(table: str) -> str:
    """Build the ``decoded`` CTE, which parses events from the JSON messages in `table`."""
    return f"""
decoded AS (
    SELECT message_id, topic_partition, arrived_at,
           {json_field("event", "userId", "BIGINT")} AS user_id,
           {json_field("event", "movieId", "BIGINT")} AS movie_id,
           {json_field("event", "rating", "FLOAT")} AS rating,
           {json_field("event", "timestamp", "BIGINT")} AS ts
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS event FROM {table})
)
"""


EVENTS = decoded_events_cte("rating_messages")


def rule_alert_ctes(source: str) -> str:
    """Build the ``rule_events`` and ``alerts`` CTEs, which apply both abuse rules to `source`."""
    return f"""
rule_events AS (
    SELECT *, {tumbling_window_start("ts")} AS window_start FROM (
        SELECT *, 'low_rating' AS alert_rule, movie_id AS subject_id, 3 AS threshold
        FROM {source} WHERE rating = 1.0
        UNION ALL
        SELECT *, 'user_flood', user_id, 5 FROM {source}
    ) WHERE subject_id IS NOT NULL AND ts IS NOT NULL
),
alerts AS (
    SELECT alert_rule, subject_id, window_start, window_start + 12 AS window_end,
           count(*) AS n_events
    FROM rule_events
    GROUP BY alert_rule, subject_id, window_start, threshold HAVING count(*) >= threshold
)
"""
