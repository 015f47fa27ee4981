"""Helpers that prepare job inputs from the tables in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.cleaning import clean_ratings
from reeltally.operators.events import decode_events
from reeltally.recommender.training import train_als
from reeltally.sources.csv_files import LINKS_CSV, MOVIES_CSV, RATINGS_CSV
from reeltally.sources.line_archive import write_csv_with_header
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.tables import read_table


def extract_rating_files(spark: SparkSession, data_dir: str) -> str:
    """Extract ``rating_lines`` to CSV files in a scratch folder and return its path."""
    return _extract_csv_files(
        read_table(spark, data_dir, "rating_lines"), RATINGS_CSV.header
    )


def extract_catalog_files(spark: SparkSession, data_dir: str) -> str:
    """Extract ``movie_lines`` to CSV files in a scratch folder and return its path."""
    return _extract_csv_files(
        read_table(spark, data_dir, "movie_lines"), MOVIES_CSV.header
    )


def extract_link_files(spark: SparkSession, data_dir: str) -> str:
    """Extract ``link_lines`` to CSV files in a scratch folder and return its path."""
    return _extract_csv_files(
        read_table(spark, data_dir, "link_lines"), LINKS_CSV.header
    )


def load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the rating history."""
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def load_decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode the stored topic messages."""
    return decode_events(read_table(spark, data_dir, "rating_messages"))


def train_and_save_model(ratings: DataFrame) -> str:
    """Train an ALS model on `ratings`, save it to a scratch folder and return the path."""
    path = create_scratch_folder(ratings.sparkSession, "model")
    train_als(ratings, path=path)
    return path


def _extract_csv_files(lines: DataFrame, header: str) -> str:
    path = create_scratch_folder(lines.sparkSession, "raw")
    write_csv_with_header(lines, path, header)
    return path
