"""End-to-end batch pipeline."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.ingest import clean_files, load_warehouse
from reeltally.jobs.recommending import train_and_recommend, users_served
from reeltally.operators.totals import row_count
from reeltally.recommender.evaluation import rmse
from reeltally.recommender.model import load_model, predict_ratings
from reeltally.recommender.splits import split_ratings
from reeltally.session import run_concurrently
from reeltally.sources.filesystem import join_path
from reeltally.sources.parquet_files import overwrite_parquet
from reeltally.sources.warehouse import PARQUET_TABLE, Warehouse

DATABASE = "movie_ratings"


def run_batch(
    spark: SparkSession, raw_path: str, output: str, database: str = DATABASE
) -> DataFrame:
    """Clean raw rating files, load the warehouse, train, recommend and evaluate.

    Writes ``cleaned``, ``model``, ``recommendations`` and a single-row ``summary`` under `output`,
    plus ``warehouse`` if the database is new. Every step overwrites its own output, so an
    interrupted pipeline is safe to rerun.
    """
    cleaned_path = join_path(output, "cleaned")
    model_path = join_path(output, "model")
    cleaned, _ = run_concurrently(
        spark,
        lambda: clean_files(spark, raw_path, cleaned_path, replace=True),
        lambda: load_warehouse(
            spark, database, raw_path, join_path(output, "warehouse")
        ),
    )
    recommendations = train_and_recommend(
        spark, cleaned_path, model_path, join_path(output, "recommendations")
    )
    train, test = split_ratings(cleaned)
    summary = rmse(predict_ratings(load_model(spark, model_path), test)).select(
        row_count(Warehouse(spark, database).table(PARQUET_TABLE))
        .scalar()
        .alias("n_warehouse"),
        row_count(cleaned).scalar().alias("n_clean"),
        row_count(train).scalar().alias("n_train"),
        users_served(recommendations).scalar().alias("n_users_served"),
        "n_scored",
        "rmse",
    )
    return overwrite_parquet(summary, join_path(output, "summary"))
