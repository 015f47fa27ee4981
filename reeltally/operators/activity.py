"""Daily rating activity per user.

A user-day is a (user, UTC date) pair with at least one row. Its size is its row count, regardless
of movie or rating value.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    lit,
    map_from_arrays,
    month,
    percentile,
    percentile_approx,
    when,
    year,
)

from reeltally.functions.stars import finite_rating
from reeltally.functions.times import to_utc_date
from reeltally.operators.joins import join_lookup
from reeltally.operators.ranking import top_k
from reeltally.sources.scratch import materialize

_USER_DAY_KEYS = ["user_id", "rating_date"]


def count_ratings_per_user_day(ratings: DataFrame) -> DataFrame:
    """Return one row per user-day, with its size as ``n_ratings``."""
    return (
        _with_rating_date(ratings)
        .groupBy(*_USER_DAY_KEYS)
        .agg(count("*").alias("n_ratings"))
    )


def top_user_days(user_days: DataFrame, k: int = 12) -> DataFrame:
    """Return the `k` largest user-days, breaking ties by lowest user id, then earliest date."""
    return top_k(user_days, k, [desc("n_ratings"), *_USER_DAY_KEYS])


def activity_summary(user_days: DataFrame) -> DataFrame:
    """Return one row with the user-day count and the exact median, p95, p99 and maximum size."""
    return _summarise_frequencies(_size_frequencies(user_days))


def activity_histogram(user_days: DataFrame, n_bins: int = 49) -> DataFrame:
    """Count user-days in log-spaced bins from 1 to the maximum size, including empty bins.

    Bins are half-open except the last. If no day has more than one rating there is only one bin.
    Every row includes the median, p99 and maximum for use as chart overlays.
    """
    frequencies = materialize(_size_frequencies(user_days))
    summary = _summarise_frequencies(frequencies).first()
    max_size = summary.max_size or 0
    n_bins = n_bins if max_size > 1 else max_size
    lower_bounds = lit(compute_bin_lower_bounds(max_size, n_bins)).cast("array<bigint>")
    bin_no = F.size(F.filter(lower_bounds, lambda bound: bound <= col("size")))
    counts = frequencies.groupBy(bin_no.alias("bin_no")).agg(
        F.sum("frequency").alias("n")
    )
    bin_ids = user_days.sparkSession.range(1, n_bins + 1, numPartitions=1)
    bins = bin_ids.select(col("id").cast("int").alias("bin_no"))
    return bins.join(counts, "bin_no", "left").select(
        "bin_no",
        F.pow(float(max_size), (col("bin_no") - 1) / n_bins).alias("lo"),
        F.pow(float(max_size), col("bin_no") / n_bins).alias("hi"),
        coalesce("n", lit(0)).alias("n_user_days"),
        lit(summary.median_size).cast("double").alias("median_size"),
        lit(summary.p99_size).cast("double").alias("p99_size"),
        lit(max_size).cast("bigint").alias("max_size"),
    )


def compute_bin_lower_bounds(max_size: int, n_bins: int) -> list[int]:
    """Return the ceiling of each bin's lower edge, ``max_size ** (i / n_bins)``.

    Compares exact integer powers, because rounding errors in logarithms can assign a size that is
    exactly on an edge to the previous bin.
    """
    sizes = range(max_size + 1)
    return [
        bisect_left(sizes, max_size**i, key=lambda size: size**n_bins)
        for i in range(n_bins)
    ]


def heavy_rater_profiles(ratings: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Compute counts, time span and mean rating for user-days strictly above a size quantile."""
    user_days = count_ratings_per_user_day(ratings)
    threshold = _size_frequencies(user_days).agg(_size_quantile(quantile)).scalar()
    heavy_days = materialize(
        user_days.where(col("n_ratings") > threshold).select(*_USER_DAY_KEYS)
    )
    heavy_day_ratings = join_lookup(
        _with_rating_date(ratings), heavy_days, _USER_DAY_KEYS, "left_semi"
    )
    return heavy_day_ratings.groupBy(*_USER_DAY_KEYS).agg(
        count("*").alias("n_rows"),
        count_distinct("movie_id").alias("n_movies"),
        (F.max("ts") - F.min("ts")).alias("span_seconds"),
        count_distinct(finite_rating()).alias("n_values"),
        avg(finite_rating()).alias("avg_rating"),
    )


def approx_yearly_quantiles(
    user_days: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate user-day size percentiles per year, with relative rank error up to 1/`accuracy`."""
    sizes = percentile_approx("n_ratings", [pct / 100 for pct in percentiles], accuracy)
    yearly_stats = user_days.groupBy(year("rating_date").alias("rating_year")).agg(
        count("*").alias("n_user_days"), sizes.alias("sizes")
    )
    size_by_percentile = explode(map_from_arrays(lit(list(percentiles)), "sizes"))
    exploded = yearly_stats.select(
        "*", size_by_percentile.alias("quantile_pct", "approx_size")
    )
    return exploded.select("rating_year", "quantile_pct", "n_user_days", "approx_size")


def approx_distinct_raters(
    ratings: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count rows and estimate distinct users per month ('2013-07'), year ('2013') and 'all'."""
    user_months = _with_rating_date(ratings).select(
        "user_id",
        year("rating_date").alias("year"),
        month("rating_date").alias("month"),
    )
    period_counts = user_months.rollup("year", "month").agg(
        count("*").alias("n_rows"),
        approx_count_distinct("user_id", relative_error).alias("approx_users"),
    )
    label = (
        when(col("year").isNull(), "all")
        .when(col("month").isNull(), format_string("%04d", "year"))
        .otherwise(format_string("%04d-%02d", "year", "month"))
    )
    return period_counts.select(label.alias("period_label"), "n_rows", "approx_users")


def _with_rating_date(ratings: DataFrame) -> DataFrame:
    filtered = ratings.where(col("user_id").isNotNull() & col("ts").isNotNull())
    return filtered.withColumn("rating_date", to_utc_date(col("ts")))


def _size_frequencies(user_days: DataFrame) -> DataFrame:
    """Count user-days by size. N ratings produce fewer than sqrt(2N) distinct sizes."""
    return user_days.groupBy(col("n_ratings").alias("size")).agg(
        count("*").alias("frequency")
    )


def _size_quantile(quantile: float) -> Column:
    return percentile("size", quantile, col("frequency"))


def _summarise_frequencies(frequencies: DataFrame) -> DataFrame:
    return frequencies.agg(
        coalesce(F.sum("frequency"), lit(0)).alias("n_user_days"),
        _size_quantile(0.5).alias("median_size"),
        _size_quantile(0.95).alias("p95_size"),
        _size_quantile(0.99).alias("p99_size"),
        F.max("size").alias("max_size"),
    )
