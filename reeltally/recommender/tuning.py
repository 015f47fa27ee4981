"""Hyperparameter tuning and training curves for the ALS model."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from reeltally.functions.vectors import dot
from reeltally.operators.joins import HotKeyCache
from reeltally.recommender.evaluation import rmse, root_mean_square
from reeltally.recommender.layout import ID_COLUMNS
from reeltally.recommender.model import DEFAULT_SETTINGS, AlsSettings, FactorModel
from reeltally.recommender.training import Snapshot, training_set
from reeltally.session import run_concurrently
from reeltally.sources.scratch import Workspace, materialize

SETTINGS_GRID = tuple(
    AlsSettings(rank, reg=reg) for rank in (6, 12) for reg in (0.05, 0.1, 0.2)
)


def tune_hyperparameters(
    train: DataFrame, validation: DataFrame, grid: Sequence[AlsSettings] = SETTINGS_GRID
) -> tuple[FactorModel, DataFrame]:
    """Return the model with the lowest validation RMSE and one row per trial, numbered from 1."""
    with training_set(train, n_fits=len(grid)) as training:
        fits = [partial(training.fit, settings) for settings in grid]
        models = run_concurrently(train.sparkSession, *fits)
    hot_key_cache = HotKeyCache(validation)
    trials = materialize(
        _union_all(
            rmse(model.with_vectors(validation, census=hot_key_cache)).select(
                lit(setting_no).alias("setting_no"),
                lit(model.settings.rank).alias("factor_rank"),
                lit(model.settings.reg).cast("double").alias("reg"),
                lit(training.n_rows).cast("bigint").alias("n_train"),
                "n_scored",
                "rmse",
            )
            for setting_no, model in enumerate(models, start=1)
        )
    )
    best_setting_no = (
        trials.orderBy(asc_nulls_last("rmse"), "setting_no").first().setting_no
    )
    return models[best_setting_no - 1], trials.withColumn(
        "is_best", col("setting_no") == best_setting_no
    )


def training_curve(
    train: DataFrame,
    test: DataFrame,
    iteration_counts: Sequence[int] = (2, 5, 10, 15),
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the training RMSE, test RMSE and ``objective`` at each of `iteration_counts`.

    All metrics come from snapshots of a single fit. Training ratings are scored within their
    panels, so only test ratings and hot users' ratings are joined to the factors.
    """
    eval_df = test.select(*ID_COLUMNS, "rating").withColumn("trains", lit(False))
    with training_set(train) as training, Workspace() as workspace:
        if training.hot:
            eval_df = eval_df.unionByName(
                training.hot.ratings.withColumn("trains", lit(True))
            )
        hot_key_cache = HotKeyCache(eval_df)
        snapshots = training.snapshots(settings, iteration_counts, workspace)
        return materialize(
            _union_all(
                _evaluate_snapshot(snapshot, eval_df, hot_key_cache, workspace)
                for snapshot in snapshots
            )
        )


def _evaluate_snapshot(
    snapshot: Snapshot,
    eval_df: DataFrame,
    hot_key_cache: HotKeyCache,
    workspace: Workspace,
) -> DataFrame:
    """Eagerly compute one metrics row, one pass at a time so each panel is in memory only once."""
    model = replace(snapshot.model, movies=workspace.store(snapshot.model.movies))
    rank = model.settings.rank
    is_train = col("trains")
    prediction = col("prediction")
    squared_norms = sum(
        dot(column, column, rank) for column in ("user_features", "movie_features")
    )
    error = col("rating").cast("double") - prediction
    partial_metrics = model.with_vectors(eval_df, census=hot_key_cache).agg(
        count_if(is_train).alias("n_train"),
        F.sum(when(is_train, error * error)).alias("squared_errors"),
        F.sum(when(is_train, squared_norms)).alias("squared_lengths"),
        count_if(~is_train).alias("n_scored"),
        root_mean_square(when(~is_train, prediction)).alias("test_rmse"),
    )
    n_train, sse, l2_penalty = map(
        F.sum, ("n_train", "squared_errors", "squared_lengths")
    )
    metrics = partial_metrics.unionByName(
        workspace.store(snapshot.misfits), allowMissingColumns=True
    ).agg(
        lit(model.settings.iterations).alias("n_iterations"),
        n_train.alias("n_train"),
        F.sum("n_scored").alias("n_scored"),
        sqrt(try_divide(sse, n_train)).alias("train_rmse"),
        F.max("test_rmse").alias("test_rmse"),
        try_divide(sse + model.settings.reg * l2_penalty, n_train).alias("objective"),
    )
    return workspace.store(metrics)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
