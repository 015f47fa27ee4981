"""DuckDB reference queries for the expected results of `reeltally.plans.ingest`."""

from reeltally.plans.shared_sql import (
    HISTORY,
    IS_DATA_LINE,
    IS_VALID,
    PARSED_LINES,
    csv_integer,
    with_ctes,
)

_CATALOG_EXPORT = f"""
export_fields AS (
    SELECT line_id, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM movie_lines WHERE {IS_DATA_LINE}
),
export AS (
    SELECT line_id, {csv_integer("fields[1]")} AS movie_id, fields[2] AS title, fields[3] AS genres
    FROM export_fields
)
"""

CLEANED_LINES = f"""{with_ctes(PARSED_LINES)}
SELECT user_id, movie_id, rating FROM parsed_lines WHERE {IS_VALID}
"""

REJECTED_LINES = f"""{with_ctes(PARSED_LINES)}
SELECT line_id, file_name, line_no, line_text,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = 'userId,movieId,rating,timestamp' THEN 'header'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN movie_id IS NULL THEN 'bad_movie'
            WHEN rating IS NULL THEN 'bad_rating'
            ELSE 'off_scale' END AS reason
FROM parsed_lines WHERE ({IS_VALID}) IS NOT TRUE
"""

TYPED_LINES = f"""{with_ctes(PARSED_LINES)}
SELECT user_id, movie_id, rating, ts FROM parsed_lines WHERE {IS_DATA_LINE}
"""

TOP_MOVIES_PER_FORMAT = f"""{with_ctes(PARSED_LINES)},
means AS (
    SELECT movie_id, avg(rating::DOUBLE) AS avg_rating, (sum(count(*)) OVER ())::BIGINT AS n_rows
    FROM parsed_lines WHERE {IS_DATA_LINE} GROUP BY movie_id
),
ranked AS (
    SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id NULLS LAST)::INT
               AS rank_no, *
    FROM means
)
SELECT unnest(['csv', 'parquet']) AS storage_format, * FROM ranked WHERE rank_no <= 10
"""

CLEANED_HISTORY = f"SELECT user_id, movie_id, rating, ts FROM ratings WHERE {IS_VALID}"

QUALITY_PROFILE = f"""{with_ctes(HISTORY)}
SELECT count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       count(*) - count(user_id) AS n_no_user,
       count(*) - count(movie_id) AS n_no_movie,
       count(*) - count(ts) AS n_no_ts,
       count(*) - count(stars) AS n_no_rating,
       count(*) FILTER (stars < 0.5 OR stars > 5.0) AS n_off_scale,
       count(user_id || ' ' || movie_id) - count(DISTINCT user_id || ' ' || movie_id)
           AS n_repeated_pairs,
       count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unlisted
FROM history
"""

CATALOG_EXPORT = (
    f"{with_ctes(_CATALOG_EXPORT)} SELECT movie_id, title, genres FROM export"
)

MERGED_CATALOG = f"""{with_ctes(_CATALOG_EXPORT)},
latest AS (
    SELECT * FROM export WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)
SELECT movie_id, latest.title, latest.genres,
       CASE WHEN movies.movie_id IS NULL THEN 'inserted'
            WHEN latest.title IS DISTINCT FROM movies.title
              OR latest.genres IS DISTINCT FROM movies.genres THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM latest LEFT JOIN movies USING (movie_id)
UNION ALL
SELECT movie_id, title, genres, 'unchanged' FROM movies ANTI JOIN latest USING (movie_id)
"""

LINK_EXPORT = f"""
SELECT {csv_integer("fields[1]")} AS movie_id,
       nullif(fields[2], '') AS registry_id, nullif(fields[3], '') AS external_id
FROM (SELECT line_no, string_split(trim(line_text, ' ' || chr(9)), ',') AS fields FROM link_lines)
WHERE line_no <> 1 AND fields <> ['']
"""
