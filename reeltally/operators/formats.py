"""Run the same queries against the CSV and Parquet copies of the ratings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reeltally.operators.totals import top_k_by_avg_rating, row_count, aggregate_ratings


def top_movie_groups(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` movies by mean of uncleaned ratings. Null movie ids also form a group."""
    return top_k_by_avg_rating(aggregate_ratings(ratings, "movie_id"), k).drop(
        "n_ratings"
    )


def compare_formats(ratings_by_format: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Return `top_movie_groups` and the row count for each ``storage_format``."""
    results = [
        top_movie_groups(ratings, k).select(
            lit(format_name).alias("storage_format"),
            "*",
            row_count(ratings).scalar().alias("n_rows"),
        )
        for format_name, ratings in ratings_by_format.items()
    ]
    return reduce(DataFrame.unionByName, results)
