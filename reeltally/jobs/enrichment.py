"""Jobs that enrich movies with metadata from an external service."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import metadata
from reeltally.session import run_concurrently
from reeltally.sources.filesystem import join_path
from reeltally.sources.json_lines import (
    read_documents,
    body_with_movie_id,
    write_documents,
)
from reeltally.sources.parquet_files import overwrite_parquet
from reeltally.sources.scratch import materialize
from reeltally.sources.versions import VersionStore
from reeltally.sources.warehouse import Warehouse

MASTER_TABLE = "movie_master"

log = logging.getLogger(__name__)


def enrich_movies(
    links: DataFrame,
    responses: DataFrame,
    output: str,
    limit: int | None = metadata.DOCUMENT_LIMIT,
) -> DataFrame:
    """Write metadata documents for the first `limit` movies that have one, or all if it is None.

    Under `output`, ``documents`` contains the JSON Lines and ``failed_lookups`` the links with no
    document. Failed lookups don't fail the job. Returns one row per written document, with the
    title read back from the output.
    """
    documents = metadata.get_first_documents(
        metadata.get_movie_documents(links, responses), limit
    )
    exported, _ = run_concurrently(
        links.sparkSession,
        lambda: _export_documents(documents, join_path(output, "documents")),
        lambda: _report_failures(links, responses, join_path(output, "failed_lookups")),
    )
    return exported


def enrich_most_rated(
    ratings: DataFrame,
    links: DataFrame,
    responses: DataFrame,
    output: str,
    limit: int = metadata.DOCUMENT_LIMIT,
) -> DataFrame:
    """Write documents for the `limit` most rated movies as JSON Lines, and return the ranking."""
    documents = metadata.get_movie_documents(links, responses)
    exported = _export_documents(
        metadata.get_most_rated_documents(documents, ratings, limit), output
    )
    return exported.select(
        "rank_no", "movie_id", "n_ratings", "external_id", "response_id", "title"
    )


def resume_enrichment(
    links: DataFrame, responses: DataFrame, store_path: str
) -> DataFrame:
    """Append documents for movies missing from the store, and return all stored documents.

    The store also acts as the checkpoint. Each run adds one ``run_no`` partition, visible only once
    complete, so an interrupted run needs no rollback. Existing documents are never overwritten.
    """
    store = _open_document_store(links.sparkSession, store_path)
    pending = links.join(store.read_all(), "movie_id", "left_anti")
    store.add(
        metadata.get_movie_documents(pending, responses).withColumn(
            "body", body_with_movie_id()
        )
    )
    return store.read_all()


def build_metadata_table(
    links: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Overwrite the metadata table with one typed row per movie that has a document."""
    documents = metadata.get_movie_documents(links, responses)
    return overwrite_parquet(metadata.flatten_metadata(documents), output)


def build_master_table(
    movies: DataFrame,
    ratings: DataFrame,
    links: DataFrame,
    responses: DataFrame,
    database: str,
    location: str | None = None,
) -> DataFrame:
    """Overwrite `MASTER_TABLE` in the warehouse and return it."""
    warehouse = Warehouse(movies.sparkSession, database)
    warehouse.create(location)
    master = metadata.build_movie_master(
        movies, ratings, metadata.get_movie_documents(links, responses)
    )
    return warehouse.replace_table(MASTER_TABLE, master)


def _export_documents(documents: DataFrame, path: str) -> DataFrame:
    documents = materialize(documents)
    write_documents(documents, path)
    titles = metadata.parse_movie_metadata(read_documents(documents.sparkSession, path))
    return documents.drop("body").join(titles.select("movie_id", "title"), "movie_id")


def _report_failures(links: DataFrame, responses: DataFrame, path: str) -> None:
    n_failed = overwrite_parquet(
        metadata.find_failed_lookups(links, responses), path
    ).count()
    if n_failed:
        log.info("%d links led to no document; they are listed in %s", n_failed, path)


def _open_document_store(spark: SparkSession, path: str) -> VersionStore:
    schema = "movie_id bigint, external_id string, response_id bigint, body string"
    return VersionStore(spark, path, schema, key="run_no")
