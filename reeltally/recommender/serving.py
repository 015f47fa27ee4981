"""Top-k recommendations from a fitted model.

Scores are dot products; ties go to the lower movie id.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from reeltally.functions.vectors import l2_normalize, dot
from reeltally.operators.joins import fits_broadcast, join_lookup
from reeltally.operators.ranking import top_k
from reeltally.recommender.least_squares import fold_in_users
from reeltally.recommender.model import FactorModel
from reeltally.recommender.search import find_nearest_neighbours, find_top_matches
from reeltally.sources.scratch import materialize

LIST_COLUMNS = ("user_id", "rank_no", "movie_id", "score")


def recommend_all(
    model: FactorModel, k: int = 10, seen: DataFrame | None = None
) -> DataFrame:
    """Return every user's exact top `k` movies. Rated movies are excluded only if in `seen`."""
    users = model.users.select("user_id", "features")
    movies = model.movies.select("movie_id", "features")
    exclusions = None if seen is None else seen.select("user_id", "movie_id")
    return find_top_matches(users, movies, k, exclusions).toDF(*LIST_COLUMNS)


def recommend_for(
    model: FactorModel, users: DataFrame, k: int = 7, seen: DataFrame | None = None
) -> DataFrame:
    """Run `recommend_all` for each distinct ``user_id`` in `users` that is in the model."""
    requested_users = model.users.join(
        users.select("user_id").distinct(), "user_id", "left_semi"
    )
    return recommend_all(replace(model, users=requested_users), k, seen)


def recommend_one(model: FactorModel, user_id: int, k: int = 7) -> DataFrame:
    """Return one user's `recommend_all` rows in a single movie scan. Unknown users get no rows."""
    user = model.users.where(col("user_id") == user_id).first()
    user_vector = lit(user.features if user else None).cast("array<float>")
    score = dot("taste", "features", model.settings.rank).cast("float").alias("score")
    scored = (
        model.movies.withColumn("taste", user_vector).select("movie_id", score).dropna()
    )
    top_movies = top_k(scored, k, [desc("score"), "movie_id"])
    return top_movies.select(lit(user_id).cast("bigint").alias("user_id"), "*")


def recommend_with_fallback(
    model: FactorModel, users: DataFrame, live_ratings: DataFrame, k: int = 7
) -> DataFrame:
    """Recommend movies for every ``user_id`` in `users`, using the best available ``source``.

    The source is 'model' for known users, 'fold_in' for new users with cleaned `live_ratings` of
    movies in the model, and 'most_rated' for the remaining cold-start users, whose scores are null.
    """
    requested_users = materialize(users.select("user_id").dropna().distinct())
    fold_in_model = fold_in_users(
        model, join_lookup(live_ratings, requested_users, ["user_id"], "left_semi")
    )
    vectors = materialize(
        model.users.join(requested_users, "user_id", "left_semi")
        .withColumn("source", lit("model"))
        .unionByName(fold_in_model.users.withColumn("source", lit("fold_in")))
    )
    personalised = recommend_all(replace(model, users=vectors), k).join(
        vectors.select("user_id", "source"), "user_id"
    )
    most_rated = top_k(model.movies, k, [desc("n_ratings"), "movie_id"])
    fallback_entries = most_rated.agg(
        collect_list(struct("rank_no", "movie_id"))
    ).scalar()
    cold_start_users = requested_users.join(vectors, "user_id", "left_anti").withColumn(
        "entries", fallback_entries
    )
    fallback = cold_start_users.select(
        "user_id", inline("entries"), lit("most_rated").alias("source")
    )
    return personalised.unionByName(fallback, allowMissingColumns=True)


def recommend_unseen(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return every user's top `k` catalog `movies` that they haven't rated, with titles."""
    catalog_model = replace(
        model, movies=model.movies.join(movies, "movie_id", "left_semi")
    )
    recommendations = recommend_all(catalog_model, k, seen=ratings)
    titles = movies.select("movie_id", "title")
    if not fits_broadcast(titles):
        # Few distinct movies are recommended, so their titles may be small enough to broadcast.
        recommendations = materialize(recommendations)
        titles = materialize(
            titles.join(recommendations.select("movie_id").distinct(), "movie_id")
        )
    with_titles = join_lookup(recommendations, titles, ["movie_id"])
    return with_titles.select("user_id", "rank_no", "movie_id", "title", "score")


def similar_movies(model: FactorModel, k: int = 10) -> DataFrame:
    """Return each movie's `k` nearest neighbours by cosine similarity (0 for a zero vector)."""
    unit_vectors = model.movies.select("movie_id", l2_normalize("features"))
    neighbours = find_nearest_neighbours(unit_vectors, k)
    similarities = neighbours.toDF(
        "movie_id", "rank_no", "similar_movie_id", "similarity"
    )
    return similarities.withColumn("similarity", col("similarity").cast("double"))


def approx_recommend_all(
    model: FactorModel, k: int = 10, recall: float = 0.98, panel_size: int = 2_000
) -> DataFrame:
    """Return every user's top `k` among the movies from `select_candidate_movies`.

    The cost doesn't grow with the catalog. Scores are exact, and the fraction of rows that match
    `recommend_all` is about `recall`.
    """
    candidates = select_candidate_movies(model, k, recall, panel_size)
    return recommend_all(
        replace(model, movies=model.movies.join(candidates, "movie_id")), k
    )


def select_candidate_movies(
    model: FactorModel, k: int, recall: float, panel_size: int
) -> DataFrame:
    """Return the exact top-`k` movies of a user sample, growing the sample until `recall` is met.

    The fraction of recommendations unique to one sampled user is the leave-one-out miss rate,
    which estimates the miss rate for all other users (Good, Biometrika 1953). In the worst case
    the sample grows to all users, and the candidates have full recall.
    """
    n_users = model.users.count()
    while True:
        fraction = min(1.0, panel_size / max(n_users, 1))
        sampled_model = replace(
            model, users=model.users.sample(fraction, seed=model.settings.seed)
        )
        movie_counts = materialize(
            recommend_all(sampled_model, k).groupBy("movie_id").count()
        )
        miss_rate = try_divide(count_if(col("count") == 1), F.sum("count"))
        if fraction == 1.0 or movie_counts.agg(miss_rate <= 1 - recall).first()[0]:
            return movie_counts.select("movie_id")
        panel_size *= 8
