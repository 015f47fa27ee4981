"""Queries that enrich movies with metadata from the external service."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.jobs import enrichment
from reeltally.operators import metadata
from reeltally.sources.scratch import materialize, create_scratch_folder
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.warehouse import scratch_database

_LOOKUP_TABLES = ("movie_links", "metadata_responses")

# Cutoff time for the first run in the resumed enrichment query.
CRAWL_CUTOFF = datetime(2019, 12, 16, tzinfo=UTC)


def usable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie links that are valid for metadata lookups."""
    return metadata.filter_valid_links(read_table(spark, data_dir, "movie_links"))


def metadata_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 200 movies with a metadata document to JSON Lines and return them."""
    links, responses = read_tables(spark, data_dir, *_LOOKUP_TABLES)
    return enrichment.enrich_movies(
        links, responses, create_scratch_folder(spark, "documents")
    )


def enrich_popular_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 200 most-rated movies with a metadata document to JSON Lines and return them."""
    inputs = read_tables(spark, data_dir, "ratings", *_LOOKUP_TABLES)
    return enrichment.enrich_most_rated(
        *inputs, create_scratch_folder(spark, "documents")
    )


def metadata_enrichment_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = CRAWL_CUTOFF
) -> DataFrame:
    """Enrich from responses before `stop_at`, resume on all responses and return the documents."""
    links, responses = read_tables(spark, data_dir, *_LOOKUP_TABLES)
    store_path = create_scratch_folder(spark, "documents")
    enrichment.resume_enrichment(
        links, responses.where(col("fetched_at") < stop_at), store_path
    )
    return enrichment.resume_enrichment(links, responses, store_path).drop("body")


def movie_metadata_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed metadata table, with one row per movie."""
    links, responses = read_tables(spark, data_dir, *_LOOKUP_TABLES)
    return enrichment.build_metadata_table(
        links, responses, create_scratch_folder(spark, "metadata")
    )


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog movies that are missing metadata, with the reason for each."""
    return metadata.find_enrichment_gaps(
        *read_tables(spark, data_dir, "movies", *_LOOKUP_TABLES)
    )


def metadata_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts by outcome and the peak rate, to detect excessive crawl rates."""
    return metadata.summarize_crawl_health(
        read_table(spark, data_dir, "metadata_responses")
    )


def movie_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse master table: catalog entry, year, rating totals and external metadata."""
    inputs = read_tables(spark, data_dir, "movies", "ratings", *_LOOKUP_TABLES)
    with scratch_database(spark) as database:
        return materialize(enrichment.build_master_table(*inputs, database))


def ratings_by_metadata_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local ratings with the metadata service's scores, grouped by the service's genres."""
    ratings, links, responses = read_tables(spark, data_dir, "ratings", *_LOOKUP_TABLES)
    return metadata.ratings_by_metadata_genre(
        ratings, metadata.get_movie_documents(links, responses)
    )
