"""DuckDB reference queries for the expected results of `reeltally.plans.enrichment`."""

from reeltally.plans.shared_sql import CATALOG, HISTORY, json_field, utc_date, with_ctes

_IS_SUCCESSFUL = """
coalesce(http_status = 200 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT', false)
"""

_DOCUMENTS = f"""
attempts AS (
    SELECT *, {_IS_SUCCESSFUL} AS worked
    FROM metadata_responses WHERE external_id <> ''
),
latest AS (
    SELECT * FROM attempts WHERE worked
    QUALIFY row_number() OVER (PARTITION BY external_id
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
documents AS MATERIALIZED (SELECT * FROM latest JOIN movie_links USING (external_id)),
typed AS (
    SELECT movie_id, external_id, response_id,
           {json_field("body", "title", "VARCHAR")} AS title,
           {json_field("body", "original_language", "VARCHAR")} AS original_language,
           {json_field("body", "release_date", "VARCHAR")} AS date_text,
           {json_field("body", "runtime", "BIGINT")} AS runtime,
           {json_field("body", "budget", "BIGINT")} AS budget,
           {json_field("body", "revenue", "BIGINT")} AS revenue,
           {json_field("body", "popularity", "DOUBLE")} AS popularity,
           {json_field("body", "vote_average", "DOUBLE")} AS vote_average,
           {json_field("body", "vote_count", "BIGINT")} AS vote_count,
           [name ->> '$' FOR name IN json_extract(body, '$.genres[*].name')
            IF json_type(name) = 'VARCHAR'] AS names,
           {json_field("body", "collection.name", "VARCHAR")} AS collection_name
    FROM documents
)
"""

_TOTALS = """
totals AS (SELECT movie_id, count(*) AS n, sum(stars) AS total FROM counted GROUP BY movie_id)
"""

USABLE_LINKS = "SELECT movie_id, external_id FROM movie_links WHERE external_id <> ''"

FIRST_DOCUMENTS = f"""{with_ctes(_DOCUMENTS)}
SELECT movie_id, external_id, response_id, title FROM typed ORDER BY movie_id LIMIT 200
"""

MOST_RATED_DOCUMENTS = f"""{with_ctes(_DOCUMENTS, HISTORY, _TOTALS)}
SELECT row_number() OVER (ORDER BY coalesce(n, 0) DESC, movie_id)::INT AS rank_no,
       movie_id, coalesce(n, 0) AS n_ratings, external_id, response_id, title
FROM typed LEFT JOIN totals USING (movie_id) QUALIFY rank_no <= 200
"""

RESUMED_DOCUMENTS = f"""{with_ctes(_DOCUMENTS)},
stored AS (
    SELECT *, if(epoch(fetched_at) < epoch(TIMESTAMP '2019-12-16'), 1, 2) AS run_no
    FROM attempts WHERE worked
    QUALIFY row_number() OVER (PARTITION BY external_id
                               ORDER BY run_no, fetched_at DESC, response_id DESC) = 1
)
SELECT movie_id, external_id, response_id, run_no FROM stored JOIN movie_links USING (external_id)
"""

MOVIE_METADATA = f"""{with_ctes(_DOCUMENTS)}
SELECT movie_id, title, original_language,
       if(regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_text >= '0001',
          try_cast(date_text AS DATE), NULL) AS release_date,
       runtime, budget, revenue, popularity, vote_average, vote_count,
       if(len(names) > 0, array_to_string(names, '|'), NULL) AS genre_names, collection_name
FROM typed
"""

ENRICHMENT_GAPS = f"""{with_ctes(_DOCUMENTS)},
tried AS (
    SELECT external_id, count(*) AS n,
           last(http_status ORDER BY fetched_at, response_id) AS last_status
    FROM attempts GROUP BY external_id
)
SELECT movie_id, nullif(external_id, '') AS external_id,
       CASE WHEN movie_links.movie_id IS NULL THEN 'no_link'
            WHEN coalesce(external_id, '') = '' THEN 'no_external_id'
            WHEN n IS NULL THEN 'never_fetched'
            ELSE 'failed' END AS reason,
       coalesce(n, 0) AS n_attempts, last_status
FROM movies LEFT JOIN movie_links USING (movie_id) LEFT JOIN tried USING (external_id)
WHERE movie_id NOT IN (SELECT movie_id FROM documents)
"""

MOVIE_MASTER = f"""{with_ctes(_DOCUMENTS, HISTORY, CATALOG, _TOTALS)}
SELECT movie_id, movies.title, genres, release_year, coalesce(n, 0) AS n_ratings,
       total / n AS avg_rating, original_language, popularity, vote_average
FROM movies JOIN movie_years USING (movie_id)
LEFT JOIN totals USING (movie_id) LEFT JOIN typed USING (movie_id)
"""

RATINGS_BY_METADATA_GENRE = f"""{with_ctes(_DOCUMENTS, HISTORY, _TOTALS)}
SELECT genre, count(*) AS n_movies, sum(n)::BIGINT AS n_ratings, sum(total) / sum(n) AS avg_rating,
       sum(vote_average * votes) / sum(votes) / 2 AS outside_avg
FROM (SELECT *, unnest(list_distinct(names)) AS genre,
             if(vote_average IS NOT NULL AND vote_count > 0, vote_count, NULL) AS votes
      FROM typed JOIN totals USING (movie_id))
GROUP BY genre
"""

CRAWL_HEALTH = f"""
SELECT {utc_date("epoch(fetched_at)")} AS fetch_date, count(*) AS n_attempts,
       count(*) FILTER (worked) AS n_succeeded,
       count(*) FILTER (http_status = 200 AND NOT worked) AS n_unreadable,
       count(*) FILTER (http_status = 404) AS n_not_found,
       count(*) FILTER (http_status = 429) AS n_rate_limited,
       count(*) FILTER (http_status IS NULL) AS n_timed_out,
       count(*) FILTER (http_status NOT IN (200, 404, 429)) AS n_other_errors,
       max(in_minute) AS peak_per_minute
FROM (SELECT *, {_IS_SUCCESSFUL} AS worked,
             count(*) OVER (PARTITION BY floor(epoch(fetched_at) / 60)) AS in_minute
      FROM metadata_responses)
GROUP BY fetch_date
"""
