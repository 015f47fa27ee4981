"""Baseline predictors to compare the recommender's metrics against."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    try_divide,
    when,
)

from reeltally.operators.joins import join_users_and_movies
from reeltally.operators.totals import movie_totals, roll_up_totals
from reeltally.recommender.evaluation import root_mean_square
from reeltally.recommender.layout import ID_COLUMNS, block_count, laid_out
from reeltally.settings import max_rows_per_key
from reeltally.sources.scratch import Workspace, materialize

COVERAGE_CATEGORIES = ("scored", "new_user", "new_movie", "both_new")


def baseline_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the RMSE of the global, movie and user means on the test rows a model could score."""
    users = train.groupBy("user_id").agg(avg("rating").alias("user_mean"))
    totals = materialize(movie_totals(train))
    movies = totals.select("movie_id", col("avg_rating").alias("movie_mean"))
    global_mean = roll_up_totals(totals).select("avg_rating").scalar()
    joined = join_users_and_movies(test, users, movies).withColumn(
        "global_mean", global_mean
    )
    predictors = ["global_mean", "movie_mean", "user_mean"]
    rmse_columns = [root_mean_square(col(name)).alias(name) for name in predictors]
    metrics = joined.agg(count("*").alias("n_scored"), *rmse_columns)
    return metrics.unpivot("n_scored", predictors, "predictor", "rmse").select(
        "predictor", "n_scored", "rmse"
    )


def cold_start_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test rows by whether their user and movie are in `train`. Always returns four rows."""
    users = train.select("user_id", lit(True).alias("knows_user")).distinct()
    movies = materialize(
        train.select("movie_id", lit(True).alias("knows_movie")).distinct()
    )
    coverage = (
        when(col("knows_user") & col("knows_movie"), "scored")
        .when(col("knows_movie"), "new_user")
        .when(col("knows_user"), "new_movie")
        .otherwise("both_new")
    )
    joined = join_users_and_movies(test, users, movies, "left")
    counts = joined.groupBy(coverage.alias("coverage")).agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )
    categories = test.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(COVERAGE_CATEGORIES))).alias("coverage")
    )
    share = try_divide("n_rows", test.agg(count("*")).scalar())
    return (
        categories.join(counts, "coverage", "left").fillna(0).withColumn("share", share)
    )


def fit_biases(
    ratings: DataFrame, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit movie and user biases to cleaned `ratings`, separating quality from rater leniency.

    All biases start at 0. Each sweep sets the movie biases, then the user biases, to the damped
    mean residual after subtracting the global mean and the other side's bias. Returns
    ``n_ratings``, ``avg_rating`` and ``adjusted_avg`` (global mean plus bias) by ``side`` and id.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    n_ratings, mean = ratings.agg(count("*"), coalesce(avg("rating"), lit(0.0))).first()
    residual = col("rating").cast("double") - mean
    rows = ratings.select(*ID_COLUMNS, "rating")
    n_blocks = block_count(
        rows.sparkSession, n_ratings, 1, max_rows_per_key(rows.sparkSession)
    )

    def compute_biases(joined: DataFrame, *keys: str) -> DataFrame:
        return joined.groupBy(*keys).agg(
            count("*").alias("n_ratings"),
            (mean + avg(residual)).alias("avg_rating"),
            (F.sum(residual - col("bias")) / (count("*") + damping)).alias("bias"),
        )

    def compute_user_biases(movies: DataFrame) -> list[DataFrame]:
        """Compute biases for unsplit users within their block, and separately for split users."""
        joined = by_movie.join(movies.select("movie_id", "bias"))
        is_split = col("is_split")
        split = (
            [compute_biases(joined.where(is_split), "user_id")]
            if by_user.has_split_ids
            else []
        )
        return [compute_biases(joined.where(~is_split), "block", "user_id"), *split]

    with laid_out(rows, n_blocks) as (by_user, by_movie), Workspace() as workspace:
        movies = workspace.store(
            compute_biases(by_user.rows.withColumn("bias", lit(0.0)), "movie_id")
        )
        for _ in range(sweeps - 1):
            parts = (
                part.drop("n_ratings", "avg_rating")
                for part in compute_user_biases(movies)
            )
            joined = reduce(DataFrame.unionByName, map(by_user.join, parts))
            movies = workspace.supersede(movies, compute_biases(joined, "movie_id"))
        parts = (
            part.drop("block") for part in compute_user_biases(workspace.keep(movies))
        )
        users = materialize(reduce(DataFrame.unionByName, parts))

    users, movies = (
        biases.select(
            lit(side).alias("side"),
            col(f"{side}_id").alias("subject_id"),
            "n_ratings",
            "avg_rating",
            (mean + col("bias")).alias("adjusted_avg"),
        )
        for side, biases in (("user", users), ("movie", movies))
    )
    return users.union(movies)
