"""Tests for recommender data splitting, training and model persistence."""

import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from reeltally.plans.inputs import load_clean_history
from reeltally.recommender import ridge, search, training
from reeltally.recommender.model import (
    VECTOR_COLUMNS,
    AlsSettings,
    FactorModel,
    ModelUnavailableError,
    load_model,
    predict_ratings,
    save_model,
)
from reeltally.recommender.serving import recommend_one
from reeltally.recommender.training import train_als
from reeltally.session import session_settings
from reeltally.settings import MAX_ROWS_PER_KEY
from tests import brute_force
from tests.brute_force import Vectors
from tests.support import to_multiset, create_df

CLEAN_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating float"
EXTREME_IDS = [-(2**63), -(2**31), -1, 0, 24, 2**31 - 1, 2**31, 2**63 - 1]


@pytest.fixture
def model(spark):
    users_df = create_df(
        spark,
        f"user_id bigint, {VECTOR_COLUMNS}",
        [(24, 2, [1, 2]), (2**40, 1, [3, 0])],
    )
    movies_df = create_df(
        spark, f"movie_id bigint, {VECTOR_COLUMNS}", [(-1, 2, [2, 1]), (5, 1, [0, 3])]
    )
    return FactorModel(users_df, movies_df, AlsSettings(rank=2))


def get_model_vectors(model: FactorModel) -> Vectors:
    return Vectors.of(model.factors().toArrow())


def test_training_supports_full_64_bit_id_range(spark, awkward_dir):
    ratings = brute_force.read_valid_history(awkward_dir)
    fitted = get_model_vectors(train_als(load_clean_history(spark, awkward_dir)))
    expected = brute_force.solve_ridge_factors(ratings, "user_id", fitted.movies)
    assert fitted.users.index.equals(expected.index)
    np.testing.assert_allclose(fitted.users, expected, atol=1e-4)
    assert fitted.rmse(ratings) < 1.05 * brute_force.fit(ratings).rmse(ratings)


def test_model_is_invariant_to_hot_key_splitting_blocks_and_partitions(
    spark, awkward_dir, monkeypatch
):
    ratings_df = load_clean_history(spark, awkward_dir)
    settings = AlsSettings(rank=5, iterations=2)
    expected = get_model_vectors(train_als(ratings_df, settings))
    for rows_per_key, n_blocks in (("400", 3), ("1000000", 7)):
        monkeypatch.setattr(training, "block_count", lambda *_, n=n_blocks: n)
        with session_settings(spark, {MAX_ROWS_PER_KEY: rows_per_key}):
            actual = get_model_vectors(
                train_als(ratings_df.repartition(n_blocks + 1), settings)
            )
        np.testing.assert_allclose(actual.users, expected.users, atol=1e-4)
        np.testing.assert_allclose(actual.movies, expected.movies, atol=1e-4)


@pytest.mark.parametrize("rank", [1, 2, 12, 40])
@pytest.mark.parametrize("batch_rows", [1, 7, 5_000])
def test_normal_equations_accumulate_across_batches(rank, batch_rows):
    rng = np.random.default_rng(rank)
    ids = np.repeat([-5, 1, 2, 3, 9], [1, 1_500, 7, 1, 20])
    fixed_factors = rng.normal(size=(len(ids), rank))
    ratings = rng.uniform(0.5, 5, len(ids))
    ratings_table = pa.table(
        {
            "id": ids,
            "is_split": ids < 0,
            "rating": ratings,
            "features": fixed_factors.tolist(),
        }
    )
    actual = pa.Table.from_batches(
        ridge.solve_ratings(ratings_table.to_batches(batch_rows), reg=0.1)
    )
    ratings_pdf = pd.DataFrame(
        {"user_id": ids, "movie_id": range(len(ids)), "rating": ratings}
    )
    expected = brute_force.solve_ridge_factors(
        ratings_pdf, "user_id", pd.DataFrame(fixed_factors)
    )
    assert actual["n_ratings"].to_pylist() == [1, 1_500, 7, 1, 20]
    np.testing.assert_allclose(actual["features"].to_pylist(), expected, atol=1e-5)


@pytest.mark.parametrize("rank", [1, 2, 12, 40])
def test_solve_block_matches_brute_force_for_varying_rating_counts(rank):
    rng = np.random.default_rng(rank)
    counts = rng.permutation([*range(1, 50), *[3] * 3_000, 20_000])
    ids = np.arange(len(counts))
    fixed_factors = rng.normal(size=(300, rank))
    ratings_pdf = pd.DataFrame({"user_id": np.repeat(ids, counts)})
    ratings_pdf["movie_id"] = rng.integers(len(fixed_factors), size=len(ratings_pdf))
    ratings_pdf["rating"] = rng.uniform(0.5, 5, len(ratings_pdf))
    ratings_by_user = (
        ratings_pdf.assign(other_block=ratings_pdf.movie_id % 7)
        .groupby("user_id")
        .agg(list)
    )
    block = ratings_by_user.rename(columns={"movie_id": "other_id"}).assign(
        id=ids, is_split=counts == 5
    )
    movies = pa.table(
        {"id": range(len(fixed_factors)), "features": fixed_factors.tolist()}
    )
    actual = (
        ridge.solve_block(pa.table(block), movies, reg=0.1).sort_by("id").to_pydict()
    )
    expected = brute_force.solve_ridge_factors(
        ratings_pdf, "user_id", pd.DataFrame(fixed_factors)
    )
    np.testing.assert_allclose(actual["features"], expected, atol=1e-5)
    assert actual["n_ratings"] == counts.tolist()
    assert actual["blocks"] == [sorted(set(blocks)) for blocks in block.other_block]
    assert list(map(bool, actual["sums"])) == block.is_split.tolist()


def test_predictions_are_unclipped_and_skip_unknown_ids(spark, model):
    pairs_df = create_df(
        spark,
        CLEAN_RATINGS_SCHEMA,
        [(24, 5, 4), (24, 5, 4), (24, 6, 4), (1, 5, 4), (None, 5, 4)],
    )
    assert to_multiset(predict_ratings(model, pairs_df)) == to_multiset(
        [(24, 5, 4.0, 6.0)] * 2
    )


def test_recommend_one_returns_entire_small_catalog_and_nothing_for_unknown_user(model):
    assert to_multiset(recommend_one(model, 24)) == to_multiset(
        [(24, 1, 5, 6.0), (24, 2, -1, 4.0)]
    )
    assert recommend_one(model, 25).isEmpty()


def test_saved_model_is_replaced_atomically(spark, model, tmp_path):
    path = str(tmp_path)
    save_model(model, path)
    failing_df = model.movies.withColumn(
        "n_ratings", raise_error("disk full").cast("bigint")
    )
    new_model = replace(
        model, users=model.users.limit(1), settings=AlsSettings(rank=2, reg=0.5)
    )
    with pytest.raises(PySparkException, match="disk full"):
        save_model(replace(new_model, movies=failing_df), path)
    serving_model = load_model(spark, path)
    assert serving_model.settings == model.settings

    save_model(new_model, path)
    assert load_model(spark, path).settings == new_model.settings
    assert (load_model(spark, path).users.count(), serving_model.users.count()) == (
        1,
        2,
    )


@pytest.mark.parametrize("damaged", ["settings.json", "users/*.parquet"])
def test_loading_missing_or_corrupt_model_raises(spark, model, tmp_path, damaged):
    with pytest.raises(ModelUnavailableError, match="No saved model"):
        load_model(spark, str(tmp_path))
    save_model(model, str(tmp_path))
    for file in (tmp_path / "version=1").glob(damaged):
        # Simulate file corruption.
        file.write_text("not what was saved")
    with pytest.raises(ModelUnavailableError, match="unreadable"):
        load_model(spark, str(tmp_path))
