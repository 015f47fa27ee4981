"""DuckDB reference queries for the `reeltally.plans.recommending` results expressible in SQL."""

from reeltally.plans.shared_sql import IS_VALID, with_ctes

_SPLIT = f"""
valid AS (SELECT user_id, movie_id, rating, rating::DOUBLE AS stars FROM ratings WHERE {IS_VALID}),
split AS (
    SELECT * EXCLUDE (x), if(x * x % 2147483647 % 10000 < 8000, 'train', 'test') AS split_name
    FROM (SELECT *, (1103515245 * user_id::HUGEINT + 214013007 * movie_id::HUGEINT + 42)
                    % 2147483647 AS x
          FROM valid)
),
train AS (SELECT * FROM split WHERE split_name = 'train'),
test AS (SELECT * FROM split WHERE split_name = 'test')
"""

SPLIT_RATINGS = (
    f"{with_ctes(_SPLIT)} SELECT user_id, movie_id, rating, split_name FROM split"
)

BASELINE_RMSE = f"""{with_ctes(_SPLIT)}
SELECT unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor, count(*) AS n_scored,
       sqrt(unnest([avg((stars - global_mean) ** 2), avg((stars - movie_mean) ** 2),
                    avg((stars - user_mean) ** 2)])) AS rmse
FROM (SELECT *, (SELECT avg(stars) FROM train) AS global_mean FROM test)
JOIN (SELECT movie_id, avg(stars) AS movie_mean FROM train GROUP BY movie_id) USING (movie_id)
JOIN (SELECT user_id, avg(stars) AS user_mean FROM train GROUP BY user_id) USING (user_id)
"""

COLD_START_COVERAGE = f"""{with_ctes(_SPLIT)},
kinds AS (
    SELECT * FROM (VALUES ('scored', true, true), ('new_user', false, true),
                          ('new_movie', true, false), ('both_new', false, false))
        AS listed (coverage, knows_user, knows_movie)
),
judged AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS knows_user,
           movie_id IN (SELECT movie_id FROM train) AS knows_movie
    FROM test
)
SELECT coverage, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       count(user_id) / (SELECT nullif(count(*), 0) FROM test) AS share
FROM kinds LEFT JOIN judged USING (knows_user, knows_movie) GROUP BY coverage
"""


def _bias_iteration_ctes(iteration: int) -> str:
    return f"""
movies_{iteration} AS (
    SELECT movie_id, sum(stars - mu - bias) / (count(*) + 10) AS bias
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id
),
users_{iteration} AS (
    SELECT user_id, sum(stars - mu - bias) / (count(*) + 10) AS bias
    FROM centred JOIN movies_{iteration} USING (movie_id) GROUP BY user_id
)"""


RATING_BIASES = f"""{with_ctes(_SPLIT)},
centred AS MATERIALIZED (SELECT *, avg(stars) OVER () AS mu FROM valid),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM valid),
{",".join(_bias_iteration_ctes(iteration) for iteration in range(1, 11))}
SELECT 'user' AS side, user_id AS subject_id, count(*) AS n_ratings, avg(stars) AS avg_rating,
       any_value(mu + bias) AS adjusted_avg
FROM centred JOIN users_10 USING (user_id) GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*), avg(stars), any_value(mu + bias)
FROM centred JOIN movies_10 USING (movie_id) GROUP BY movie_id
"""
