"""Movie metadata from the raw responses of the external metadata service.

An attempt succeeded if it has status 200 and a well-formed JSON object as its body. A movie's
document is the body of the latest successful attempt for the external id that it is linked to.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    lit,
    max_by,
    size,
    struct,
    transform,
    try_variant_get,
    unix_seconds,
    when,
)

from reeltally.functions.json_fields import (
    is_json_object,
    extract_json_string,
    extract_json_fields,
    parse_single_object,
)
from reeltally.functions.times import floor_to_window, to_utc_date
from reeltally.operators.catalog import with_release_year
from reeltally.operators.joins import join_lookup
from reeltally.operators.ranking import top_k
from reeltally.operators.totals import movie_totals, rated_movies

# Default maximum number of documents in a limited enrichment.
DOCUMENT_LIMIT = 200

# Text fields are read as variants, since a string column would coerce any JSON value to text.
_DOCUMENT_FIELDS = (
    "title: variant, original_language: variant, release_date: variant, runtime: bigint, "
    "budget: bigint, revenue: bigint, popularity: double, vote_average: double, "
    "vote_count: bigint, genres: variant, collection: variant"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Return the links with a non-empty external id. Ids are not trimmed or normalized."""
    return links.where(col("external_id") != "").select("movie_id", "external_id")


def get_movie_documents(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest successful response for each linked movie that has one."""
    latest_response = max_by(struct("response_id", "body"), _recency_key())
    latest_by_id = (
        responses.where(_is_successful_response())
        .groupBy("external_id")
        .agg(latest_response.alias("newest"))
    )
    documents = latest_by_id.select("external_id", "newest.*")
    matched = join_lookup(filter_valid_links(links), documents, ["external_id"])
    return matched.select("movie_id", "external_id", "response_id", "body")


def get_first_documents(
    documents: DataFrame, limit: int | None = DOCUMENT_LIMIT
) -> DataFrame:
    """Return the first `limit` documents by movie id, or all if None. Failures don't count."""
    return documents if limit is None else documents.orderBy("movie_id").limit(limit)


def get_most_rated_documents(
    documents: DataFrame, ratings: DataFrame, limit: int = DOCUMENT_LIMIT
) -> DataFrame:
    """Return the documents of the `limit` most rated movies, with ``rank_no`` and ``n_ratings``."""
    return top_k(
        _with_rating_count(documents, ratings), limit, [desc("n_ratings"), "movie_id"]
    )


def parse_movie_metadata(documents: DataFrame) -> DataFrame:
    """Parse the documents into typed columns. Missing fields and JSON type mismatches become null.

    If an object has duplicate keys, the last value is used.
    """
    fields = documents.select(
        "movie_id", "body", extract_json_fields(col("body"), _DOCUMENT_FIELDS)
    )
    date_text = extract_json_string(col("release_date"))
    return fields.select(
        "movie_id",
        extract_json_string(col("title")).alias("title"),
        extract_json_string(col("original_language")).alias("original_language"),
        when(date_text.rlike(_DATE_PATTERN), date_text.try_cast("date")).alias(
            "release_date"
        ),
        "runtime",
        "budget",
        "revenue",
        "popularity",
        "vote_average",
        "vote_count",
        _genre_names().alias("genre_names"),
        _collection_name().alias("collection_name"),
    )


def flatten_metadata(documents: DataFrame) -> DataFrame:
    """Return parsed metadata with genre names pipe-delimited as in the catalog, or null if none."""
    delimited_genres = when(size("genre_names") > 0, array_join("genre_names", "|"))
    return parse_movie_metadata(documents).withColumn("genre_names", delimited_genres)


def find_failed_lookups(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Return valid links without a document, with ``n_attempts`` and the ``last_status`` if any."""
    outcomes = _lookup_outcomes(links, responses)
    return outcomes.where(~col("succeeded")).drop("succeeded")


def find_enrichment_gaps(
    movies: DataFrame, links: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return catalog movies without a document, with the ``reason``, for the next crawl."""
    linked = links.select("movie_id", lit(True).alias("linked"))
    outcomes = (
        movies.select("movie_id")
        .join(linked, "movie_id", "left")
        .join(_lookup_outcomes(links, responses), "movie_id", "left")
        .fillna({"linked": False, "succeeded": False, "n_attempts": 0})
    )
    reason = (
        when(~col("linked"), "no_link")
        .when(col("external_id").isNull(), "no_external_id")
        .when(col("n_attempts") == 0, "never_fetched")
        .otherwise("failed")
    )
    return outcomes.where(~col("succeeded")).select(
        "movie_id", "external_id", reason.alias("reason"), "n_attempts", "last_status"
    )


def summarize_crawl_health(responses: DataFrame) -> DataFrame:
    """Return each UTC day's attempt counts by outcome and its peak attempts per minute.

    If ``n_rate_limited`` rises with ``peak_per_minute``, the crawl is exceeding the rate limit.
    """
    status = col("http_status")
    epoch_seconds = unix_seconds("fetched_at")
    outcome_conditions = {
        "n_succeeded": _is_successful_response(),
        "n_unreadable": status == HTTPStatus.OK.value,
        "n_not_found": status == HTTPStatus.NOT_FOUND.value,
        "n_rate_limited": status == HTTPStatus.TOO_MANY_REQUESTS.value,
        "n_timed_out": status.isNull(),
        "n_other_errors": lit(True),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in outcome_conditions.items()]
    )
    attempts = responses.select(
        floor_to_window(epoch_seconds, 60).alias("minute"), outcome.alias("cause")
    )
    outcome_counts = attempts.groupBy("minute", "cause").count()
    minute_counts = outcome_counts.groupBy("minute").agg(
        F.sum("count").alias("n_attempts"),
        *[
            F.sum(when(col("cause") == name, col("count"))).alias(name)
            for name in outcome_conditions
        ],
    )
    daily_counts = minute_counts.groupBy(
        to_utc_date(col("minute")).alias("fetch_date")
    ).agg(
        *[F.sum(name).alias(name) for name in ["n_attempts", *outcome_conditions]],
        F.max("n_attempts").alias("peak_per_minute"),
    )
    return daily_counts.fillna(0)


def build_movie_master(
    movies: DataFrame, ratings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Enrich every catalog movie with its release year, rating totals and external metadata."""
    metadata_cols = ["original_language", "popularity", "vote_average"]
    joined = (
        with_release_year(movies)
        .join(movie_totals(ratings), "movie_id", "left")
        .join(
            parse_movie_metadata(documents).select("movie_id", *metadata_cols),
            "movie_id",
            "left",
        )
    )
    return joined.fillna({"n_ratings": 0}).select(
        "movie_id",
        "title",
        "genres",
        "release_year",
        "n_ratings",
        "avg_rating",
        *metadata_cols,
    )


def ratings_by_metadata_genre(ratings: DataFrame, documents: DataFrame) -> DataFrame:
    """Aggregate local ratings by external genre, with the external score rescaled to stars."""
    movies = rated_movies(ratings, parse_movie_metadata(documents))
    has_votes = col("vote_average").isNotNull() & (col("vote_count") > 0)
    vote_count = when(has_votes, col("vote_count").cast("double"))
    movie_genres = movies.withColumn("genre", explode(array_distinct("genre_names")))
    return movie_genres.groupBy("genre").agg(
        count("*").alias("n_movies"),
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
        (F.sum(vote_count * col("vote_average")) / F.sum(vote_count) / 2).alias(
            "outside_avg"
        ),
    )


def _genre_names() -> Column:
    genres = try_variant_get("genres", "$", "array<variant>")
    names = transform(genres, lambda genre: extract_json_string(genre, "$.name"))
    fallback = transform(
        from_json(_field_as_json("genres"), "array<string>"), _extract_name
    )
    return array_compact(when(col("genres").isNotNull(), names).otherwise(fallback))


def _collection_name() -> Column:
    name = extract_json_string(col("collection"), "$.name")
    fallback = _extract_name(_field_as_json("collection"))
    return when(col("collection").isNotNull(), name).otherwise(fallback)


def _field_as_json(name: str) -> Column:
    """Extract a field as JSON text, for values with duplicate keys, which a variant can't hold."""
    return from_json("body", f"{name} string")[name]


def _extract_name(text: Column) -> Column:
    return extract_json_string(parse_single_object(text, "name: variant")[0]["name"])


def _is_successful_response() -> Column:
    return col("http_status").eqNullSafe(HTTPStatus.OK.value) & is_json_object(
        col("body")
    )


def _recency_key() -> Column:
    return struct("fetched_at", "response_id")


def _lookup_outcomes(links: DataFrame, responses: DataFrame) -> DataFrame:
    attempts = responses.groupBy("external_id").agg(
        count("*").alias("n_attempts"),
        max_by("http_status", _recency_key()).alias("last_status"),
        bool_or(_is_successful_response()).alias("succeeded"),
    )
    outcomes = join_lookup(filter_valid_links(links), attempts, ["external_id"], "left")
    return outcomes.fillna({"n_attempts": 0, "succeeded": False}).select(
        "movie_id", "external_id", "n_attempts", "last_status", "succeeded"
    )


def _with_rating_count(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    counts = movie_totals(ratings).select("movie_id", "n_ratings")
    return movies.join(counts, "movie_id", "left").fillna({"n_ratings": 0})
