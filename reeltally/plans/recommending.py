"""Queries that train, evaluate and serve the recommender. Each query fits the models it needs."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import recommending
from reeltally.jobs.batch import run_batch
from reeltally.operators.cleaning import clean_ratings
from reeltally.plans.inputs import (
    extract_rating_files,
    train_and_save_model,
    load_decoded_events,
    load_clean_history,
)
from reeltally.recommender import baselines, evaluation, serving, splits, tuning
from reeltally.recommender.model import predict_ratings
from reeltally.recommender.training import train_als
from reeltally.sources.csv_files import write_cleaned
from reeltally.sources.filesystem import join_path
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.tables import read_table
from reeltally.sources.warehouse import scratch_database


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid rating as train or test using an 80/20 split."""
    return splits.with_split_name(load_clean_history(spark, data_dir))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of three mean baselines that the recommender must outperform."""
    return baselines.baseline_rmse(*_load_train_test_split(spark, data_dir))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of test ratings whose user or movie is absent from the training set."""
    return baselines.cold_start_coverage(*_load_train_test_split(spark, data_dir))


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie means adjusted for user bias and user means adjusted for movie bias."""
    return baselines.fit_biases(load_clean_history(spark, data_dir))


def als_train_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the cleaned CSV, then write and return each user's top 10 recommendations."""
    root = create_scratch_folder(spark, "training")
    cleaned_path, model_path, recs_path = (
        join_path(root, name) for name in ("cleaned", "model", "lists")
    )
    write_cleaned(load_clean_history(spark, data_dir), cleaned_path)
    return recommending.train_and_recommend(spark, cleaned_path, model_path, recs_path)


def als_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's test RMSE and its top 7 recommendations for the sample user."""
    train, _ = _load_train_test_split(spark, data_dir)
    return recommending.evaluate_model(
        load_clean_history(spark, data_dir), train_and_save_model(train)
    )


def batch_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from raw files through evaluation and return its summary."""
    raw_path = extract_rating_files(spark, data_dir)
    with scratch_database(spark) as database:
        return run_batch(
            spark, raw_path, create_scratch_folder(spark, "batch"), database
        )


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained model's user and movie latent factors."""
    train, _ = _load_train_test_split(spark, data_dir)
    return train_als(train).factors()


def als_predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each test row that the trained model can score."""
    train, test = _load_train_test_split(spark, data_dir)
    return predict_ratings(train_als(train), test)


def als_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and mean-baseline test RMSE by number of training ratings per user."""
    train, test = _load_train_test_split(spark, data_dir)
    return evaluation.errors_by_activity(train_als(train), train, test)


def als_recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 7 recommendations for each known user who requested them."""
    train, _ = _load_train_test_split(spark, data_dir)
    requests = read_table(spark, data_dir, "recommendation_requests")
    return serving.recommend_for(train_als(train), requests)


def als_serve_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 7 movies per requesting user, falling back to live ratings, then popularity."""
    model = train_als(load_clean_history(spark, data_dir))
    requests = read_table(spark, data_dir, "recommendation_requests")
    return serving.recommend_with_fallback(
        model, requests, _load_clean_live_ratings(spark, data_dir)
    )


def als_movie_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of top 10 lists each movie appears in, along with its rating count."""
    model = train_als(load_clean_history(spark, data_dir))
    return evaluation.movie_exposure(model, serving.recommend_all(model))


def als_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error after 2, 5, 10 and 15 iterations."""
    return tuning.training_curve(*_load_train_test_split(spark, data_dir))


def als_tune_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE for six combinations of rank and regularization."""
    return recommending.tune_model(
        load_clean_history(spark, data_dir), create_scratch_folder(spark, "model")
    )


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top 10 hits on liked test movies between the model and a popularity baseline."""
    train, _ = _load_train_test_split(spark, data_dir)
    ratings = load_clean_history(spark, data_dir)
    recs_path = create_scratch_folder(spark, "lists")
    return recommending.evaluate_lists(ratings, train_and_save_model(train), recs_path)


def als_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of each user's top 10 catalog movies that they haven't rated."""
    ratings = load_clean_history(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    recs_path = create_scratch_folder(spark, "lists")
    return recommending.serve_unseen(
        ratings, movies, train_and_save_model(ratings), recs_path
    )


def approx_recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 10 recommendations from a candidate set of movies."""
    return serving.approx_recommend_all(train_als(load_clean_history(spark, data_dir)))


def als_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 10 nearest neighbors in factor space, for 'more like this' lists."""
    return serving.similar_movies(train_als(load_clean_history(spark, data_dir)))


def als_refresh_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the history-only model with one retrained with live ratings, on live test data."""
    history = load_clean_history(spark, data_dir)
    model_path = train_and_save_model(splits.split_ratings(history)[0])
    return recommending.refresh_model(
        history, _load_clean_live_ratings(spark, data_dir), model_path
    )


def als_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's movie factors and folded-in factors for new users in the live topic."""
    model_path = train_and_save_model(load_clean_history(spark, data_dir))
    live_ratings = _load_clean_live_ratings(spark, data_dir)
    return recommending.serve_new_users(
        live_ratings, model_path, create_scratch_folder(spark, "users")
    ).factors()


def _load_train_test_split(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return splits.split_ratings(load_clean_history(spark, data_dir))


def _load_clean_live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(load_decoded_events(spark, data_dir))
