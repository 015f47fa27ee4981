"""Tests that panel-based ALS matches the reference model without shuffling non-hot user factors."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from reeltally.plans.inputs import load_clean_history
from reeltally.recommender import panels, training
from reeltally.recommender.layout import in_blocks
from reeltally.recommender.least_squares import init_block_vectors
from reeltally.recommender.model import AlsSettings, FactorModel
from reeltally.recommender.tuning import training_curve
from tests import brute_force
from tests.support import generate_sparse_ratings, measure_shuffle_bytes
from tests.test_training import get_model_vectors


def test_training_shuffles_fewer_bytes_than_user_factor_size(spark):
    n_users = 40_000
    settings = AlsSettings(rank=16, iterations=3)
    ratings = generate_sparse_ratings(spark, n_users)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: training.train_als(ratings, settings)
    )
    assert 0 < shuffle_bytes < n_users * settings.rank * 4


def test_multiple_panels_and_pieces_match_reference_model(
    spark, awkward_dir, monkeypatch
):
    ratings = load_clean_history(spark, awkward_dir)
    settings = AlsSettings(rank=5, iterations=2)
    with in_blocks(ratings, 1) as (_, by_movie):
        initial_factors = init_block_vectors(by_movie, settings).toPandas()
    rows = brute_force.read_valid_history(awkward_dir)
    users = pd.DataFrame(
        np.stack(initial_factors.features), index=initial_factors.id, dtype=float
    )
    for _ in range(settings.iterations):
        movies = brute_force.solve_ridge_factors(rows, "movie_id", users)
        users = brute_force.solve_ridge_factors(rows, "user_id", movies)

    monkeypatch.setattr(training, "block_count", lambda *_: 3)
    monkeypatch.setattr(panels.Census, "piece_count", lambda *_: 4)
    fitted = get_model_vectors(training.train_als(ratings, settings))
    np.testing.assert_allclose(fitted.users, users, atol=1e-4)
    np.testing.assert_allclose(fitted.movies, movies, atol=1e-4)


def test_wide_panels_reduce_shuffle_without_changing_model(spark, monkeypatch):
    ratings = spark.range(480_000).selectExpr(
        "id div 40 AS user_id",
        "pmod(xxhash64(id), 5000) AS movie_id",
        "float(1 + pmod(hash(id), 5)) AS rating",
    )

    def fit() -> tuple[int, brute_force.Vectors]:
        with training.training_set(ratings) as dataset:
            packets = dataset.panels.first_sums(AlsSettings()).collect()
            n_bytes = sum(len(array) for packet in packets for array in packet.arrays)
            return n_bytes, get_model_vectors(dataset.fit(AlsSettings(iterations=2)))

    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    narrow_bytes, narrow_model = fit()
    monkeypatch.setattr(training, "PIECE_RATINGS", 1_000)
    wide_bytes, wide_model = fit()
    assert wide_bytes < 0.7 * narrow_bytes
    np.testing.assert_allclose(wide_model.users, narrow_model.users, atol=1e-5)
    np.testing.assert_allclose(wide_model.movies, narrow_model.movies, atol=1e-5)


def test_training_curve_joins_only_held_out_rows_to_factors(spark):
    ratings = generate_sparse_ratings(spark, 5_000)
    settings = AlsSettings(rank=4, iterations=2)
    original_join = FactorModel.with_vectors
    with patch.object(
        FactorModel, "with_vectors", autospec=True, side_effect=original_join
    ) as join_spy:
        (metrics,) = training_curve(
            ratings, ratings.where("user_id < 9"), [2], settings
        ).collect()
    assert [call.args[1].count() for call in join_spy.call_args_list] == [18]
    assert (metrics.n_train, metrics.n_scored) == (10_000, 18)
    model = training.train_als(ratings, settings)
    assert metrics.train_rmse == pytest.approx(
        get_model_vectors(model).rmse(ratings.toPandas())
    )
