"""Aggregate ratings by genre. A rating counts in full toward each of its movie's genres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    sqrt,
    transform,
)

from reeltally.functions.stars import finite_rating
from reeltally.functions.times import to_utc_date
from reeltally.functions.titles import split_genres
from reeltally.operators.catalog import (
    FIRST_YEAR,
    LAST_YEAR,
    explode_genres,
    filter_by_release_year,
)
from reeltally.operators.joins import join_lookup
from reeltally.operators.ranking import top_k_per_group
from reeltally.operators.totals import rated_movies, roll_up_totals, aggregate_ratings


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and mean for each genre."""
    return roll_up_totals(explode_genres(rated_movies(ratings, movies)), "genre").drop(
        "rating_sum"
    )


def genre_yearly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean rating per genre and rating year, with the previous year's mean."""
    year = F.year(to_utc_date(col("ts"))).alias("rating_year")
    filtered_ratings = ratings.where(
        col("ts").isNotNull() & finite_rating().isNotNull()
    )
    movie_years = aggregate_ratings(filtered_ratings, "movie_id", year).join(
        movies, "movie_id"
    )
    genre_years = roll_up_totals(explode_genres(movie_years), "genre", "rating_year")
    prev_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    prev_avg_rating = F.max("avg_rating").over(prev_year_window)
    return genre_years.drop("rating_sum").withColumn("prev_avg_rating", prev_avg_rating)


def genre_decade_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute the mean rating per genre and release decade, with the overall ``decade_avg``."""
    movies_in_range = filter_by_release_year(
        rated_movies(ratings, movies), first_year, last_year
    )
    genre_decades = roll_up_totals(
        explode_genres(movies_in_range), "genre", "release_decade"
    )
    decade_averages = roll_up_totals(movies_in_range, "release_decade").select(
        "release_decade", col("avg_rating").alias("decade_avg")
    )
    return genre_decades.join(decade_averages, "release_decade").select(
        "genre", "release_decade", "n_ratings", "avg_rating", "decade_avg"
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 30
) -> DataFrame:
    """Return each genre's `k` highest-rated movies with at least `min_ratings` ratings."""
    eligible_movies = rated_movies(ratings, movies).where(
        col("n_ratings") >= min_ratings
    )
    movie_genres = explode_genres(eligible_movies).drop("genre_no").distinct()
    top_movies = top_k_per_group(
        movie_genres, ["genre"], k, [desc("avg_rating"), "movie_id"]
    )
    return top_movies.select(
        "genre", "rank_no", "movie_id", "title", "n_ratings", "avg_rating"
    )


def genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's audience size and the mean and standard deviation of its ratings.

    ``reach`` is the genre's share of all users who rated a movie in the catalog.
    """
    filtered_ratings = ratings.select(
        "user_id", "movie_id", finite_rating().alias("stars")
    ).dropna()
    catalog = movies.select("movie_id", "genres")
    user_movies = join_lookup(
        filtered_ratings.select("user_id", "movie_id"), catalog, ["movie_id"]
    )
    genre_stats = _compute_genre_moments(filtered_ratings, catalog).join(
        _compute_genre_reach(user_movies), "genre"
    )
    return genre_stats.select(
        "genre",
        "n_ratings",
        "n_users",
        "n_movies",
        "reach",
        "avg_rating",
        "rating_stddev",
    )


def _compute_genre_reach(user_movies: DataFrame) -> DataFrame:
    """Compute ``n_users`` and ``reach`` per genre from each user's set of genres.

    Set size is bounded by the catalog's distinct genre lists. A null sentinel genre is appended to
    every set, so its count is the total number of users.
    """
    flattened_genres = flatten(
        transform(collect_set("genres"), lambda genres: split_genres(genres))
    )
    user_genres = user_movies.groupBy("user_id").agg(
        array_distinct(flattened_genres).alias("genres")
    )
    genre = explode(array_append("genres", lit(None).cast("string"))).alias("genre")
    user_counts = (
        user_genres.select(genre).groupBy("genre").agg(count("*").alias("n_users"))
    )
    total_users = F.max("n_users").over(Window.partitionBy())
    return user_counts.withColumn("reach", col("n_users") / total_users)


def _compute_genre_moments(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    movie_totals = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        F.sum("stars").alias("total"),
        F.sum(col("stars") * col("stars")).alias("squares"),
    )
    mean = F.sum("total") / F.sum("n")
    variance = greatest(F.sum("squares") / F.sum("n") - mean * mean, lit(0.0))
    return (
        explode_genres(movie_totals.join(catalog, "movie_id"))
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            count_distinct("movie_id").alias("n_movies"),
            mean.alias("avg_rating"),
            sqrt(variance).alias("rating_stddev"),
        )
    )
