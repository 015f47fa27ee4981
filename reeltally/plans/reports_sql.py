"""DuckDB reference queries for the expected results of `reeltally.plans.reports`."""

from reeltally.plans.shared_sql import CATALOG, HISTORY, with_ctes

_BASE = with_ctes(HISTORY, CATALOG)

RELEASE_YEARS = f"{with_ctes(CATALOG)} SELECT * FROM movie_years"

MOVIE_GENRES = f"{with_ctes(CATALOG)} SELECT * FROM movie_genres"

MOVIE_TOTALS = f"""{with_ctes(HISTORY)}
SELECT movie_id, count(stars) AS n_ratings, coalesce(sum(stars), 0) AS rating_sum,
       avg(stars) AS avg_rating
FROM history WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

MOVIE_DAYS = f"""{with_ctes(HISTORY)}
SELECT movie_id, rating_date, count(stars) AS n_ratings, avg(stars) AS day_avg
FROM history WHERE movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY movie_id, rating_date
"""

TOP_MOVIES = f"""
SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id)::INT AS rank_no,
       movie_id, avg_rating, n_ratings
FROM ({MOVIE_TOTALS}) WHERE n_ratings > 0 QUALIFY rank_no <= 10
"""

GENRE_RATINGS = f"""{_BASE}
SELECT genre, count(*) AS n_ratings, avg(stars) AS avg_rating
FROM counted JOIN movie_genres USING (movie_id) GROUP BY genre
"""

YEAR_RATINGS = f"""{_BASE}
SELECT release_year, count(*) AS n_ratings, avg(stars) AS avg_rating
FROM counted JOIN covered_years USING (movie_id) GROUP BY release_year
"""

YEAR_VOLUME = f"SELECT release_year, n_ratings FROM ({YEAR_RATINGS})"

DECADE_RATINGS = f"""{_BASE}
SELECT release_decade, count(*) AS n_ratings, avg(stars) AS avg_rating
FROM counted JOIN covered_years USING (movie_id) GROUP BY release_decade
"""

GENRE_YEAR_REPORT = f"""
SELECT 'genre' AS section, genre AS label,
       row_number() OVER (ORDER BY avg_rating DESC, genre)::INT AS rank_no, n_ratings, avg_rating
FROM ({GENRE_RATINGS})
UNION ALL
SELECT 'year', release_year::VARCHAR, row_number() OVER (ORDER BY release_year)::INT,
       n_ratings, avg_rating
FROM ({YEAR_RATINGS})
UNION ALL
SELECT 'decade', release_decade::VARCHAR, row_number() OVER (ORDER BY release_decade)::INT,
       n_ratings, avg_rating
FROM ({DECADE_RATINGS})
"""

GENRE_YEARLY_TREND = f"""{_BASE},
genre_years AS (
    SELECT genre, year(rating_date)::INT AS rating_year, count(*) AS n_ratings,
           avg(stars) AS avg_rating
    FROM counted JOIN movie_genres USING (movie_id) WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT this.*, previous.avg_rating AS prev_avg_rating
FROM genre_years AS this LEFT JOIN genre_years AS previous
  ON previous.genre = this.genre AND previous.rating_year = this.rating_year - 1
"""

GENRE_AUDIENCE = f"""{_BASE},
viewed AS (SELECT * FROM counted SEMI JOIN movies USING (movie_id) WHERE user_id IS NOT NULL)
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM viewed) AS reach,
       avg(stars) AS avg_rating, stddev_pop(stars) AS rating_stddev
FROM viewed JOIN movie_genres USING (movie_id) GROUP BY genre
"""

GENRE_DECADE_RATINGS = f"""{_BASE},
dated AS (SELECT * FROM counted JOIN covered_years USING (movie_id)),
decades AS (SELECT release_decade, avg(stars) AS decade_avg FROM dated GROUP BY release_decade)
SELECT genre, release_decade, count(*) AS n_ratings, avg(stars) AS avg_rating, decade_avg
FROM dated JOIN movie_genres USING (movie_id) JOIN decades USING (release_decade)
GROUP BY genre, release_decade, decade_avg
"""

TOP_MOVIES_PER_GENRE = f"""{with_ctes(CATALOG)}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id)::INT AS rank_no,
       movie_id, title, n_ratings, avg_rating
FROM ({MOVIE_TOTALS})
JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) USING (movie_id)
JOIN movies USING (movie_id)
WHERE n_ratings >= 30 QUALIFY rank_no <= 10
"""

STAR_DISTRIBUTION = f"""{_BASE},
cells AS (
    SELECT release_year, floor(stars * 2)::INT AS half_stars, count(*) AS n_ratings
    FROM counted JOIN covered_years USING (movie_id) WHERE stars BETWEEN 0.5 AND 5.0 GROUP BY ALL
)
SELECT *, n_ratings / sum(n_ratings) OVER (PARTITION BY release_year) AS share FROM cells
"""

RATINGS_BY_AGE = f"""{_BASE},
aged AS (
    SELECT movie_id, stars, (year(rating_date) - release_year)::INT AS age,
           stars - avg(stars) OVER (PARTITION BY movie_id) AS shift
    FROM counted JOIN movie_years USING (movie_id) WHERE ts IS NOT NULL AND release_year IS NOT NULL
)
SELECT if(age >= 0, age, NULL) AS movie_age, age < 0 AS before_release,
       count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings,
       avg(stars) AS avg_rating, avg(shift) AS avg_shift
FROM aged GROUP BY movie_age, before_release
"""
