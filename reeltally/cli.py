"""Command-line interface. Each command is a function whose parameters define its CLI arguments.

Input table paths are read as Parquet files or directories, or as CSV if they end in ``.csv``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reeltally.functions.stars import round_for_display
from reeltally.jobs import enrichment, ingest, recommending, reports
from reeltally.jobs.batch import DATABASE, run_batch
from reeltally.operators.alerts import TRIGGER_SECONDS
from reeltally.operators.catalog import get_latest_entries
from reeltally.operators.cleaning import clean_ratings
from reeltally.operators.metadata import DOCUMENT_LIMIT
from reeltally.plans.directory import named_queries
from reeltally.recommender.model import ModelUnavailableError, load_model
from reeltally.recommender.serving import recommend_for, similar_movies
from reeltally.session import SHUFFLE_PARTITIONS, is_local
from reeltally.sources import csv_files
from reeltally.sources.parquet_files import overwrite_parquet
from reeltally.sources.tables import SCHEMAS
from reeltally.sources.topics import DEFAULT_PARTITION_LIMIT, FolderTopic, resolve_topic
from reeltally.streaming import detectors, landing, serving, windows
from reeltally.streaming.clock import MAX_EARLY_SECONDS
from reeltally.streaming.intake import RateLimitedConsumer
from reeltally.streaming.job import ClockedJob
from reeltally.streaming.monitor import AbuseMonitor
from reeltally.streaming.rollover import (
    RatingHistory,
    RollingArchive,
    reconcile_daily_totals,
    roll_over,
)

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}

STREAM_JOBS = {
    "monitor": AbuseMonitor,
    "flood-sessions": detectors.FloodSessions,
    "coordinated-attacks": windows.CoordinatedAttacks,
    "dashboard": windows.LiveDashboard,
    "daily-drops": detectors.DailyDrops,
    "hot-movies": detectors.HotMovies,
    "decode": landing.EventLog,
    "archive": landing.EventArchive,
    "rolling-archive": RollingArchive,
    "deduplicate": landing.DistinctEvents,
    "ledger": landing.IntakeLedger,
    "latest-ratings": serving.LatestRatings,
    "movie-totals": serving.MovieTotals,
    "score": serving.EventScores,
}

_CSV_FORMATS_BY_TABLE = {
    "ratings": csv_files.RATINGS_CSV,
    "movies": csv_files.MOVIES_CSV,
    "movie_links": csv_files.LINKS_CSV,
}

log = logging.getLogger(__name__)


class UsageError(ValueError):
    """Raised when command-line arguments are missing or invalid."""


def command(function: Callable) -> Callable:
    """Register a function with the signature ``(spark, ...)`` as a CLI command."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def clean(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> DataFrame:
    """Clean raw rating CSV files and write them to the training input directory."""
    return ingest.clean_files(spark, source, target, replace)


@command
def quarantine(spark: SparkSession, lines: str, target: str) -> DataFrame:
    """Quarantine archived rating lines rejected by cleaning, and count them by reason."""
    rejected = ingest.quarantine_lines(
        _read_table(spark, "rating_lines", lines), target
    )
    return rejected.groupBy("reason").count().orderBy("reason")


@command
def convert(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert rating CSV files to Parquet, and show the space saved."""
    ingest.csv_to_parquet(spark, source, target)
    return ingest.measure_storage(spark, source, target)


@command
def warehouse(
    spark: SparkSession, database: str, folder: str, timed: bool = False
) -> DataFrame:
    """Load rating CSV files into catalog tables, and compare or time CSV and Parquet queries."""
    comparison = ingest.load_warehouse(spark, database, folder)
    return ingest.benchmark_formats(spark, database) if timed else comparison


@command
def store_catalog(spark: SparkSession, movies: str, table: str) -> None:
    """Write the given movies as the latest version of the catalog table."""
    ingest.write_catalog(_read_table(spark, "movies", movies), table)


@command
def upsert_catalog(spark: SparkSession, lines: str, table: str) -> DataFrame:
    """Upsert the archived lines of a catalog export into the catalog table."""
    return ingest.upsert_catalog(
        get_latest_entries(_read_table(spark, "movie_lines", lines)), table
    )


@command
def genre_report(
    spark: SparkSession, ratings: str, movies: str, output: str
) -> DataFrame:
    """Report the average rating and rating count by genre, release year and decade."""
    inputs = _read_table(spark, "ratings", ratings), _read_table(
        spark, "movies", movies
    )
    report = reports.write_genre_year_report(*inputs, output)
    return report.drop("avg_rating").orderBy("section", "rank_no")


@command
def anomaly_report(
    spark: SparkSession, ratings: str, movies: str, output: str
) -> DataFrame:
    """Report the most severe rating-drop bursts and the most active user-days."""
    inputs = _read_table(spark, "ratings", ratings), _read_table(
        spark, "movies", movies
    )
    report = reports.write_anomaly_report(*inputs, output)
    return report.withColumn("score", round_for_display(col("score"))).orderBy(
        "section", "rank_no"
    )


@command
def activity_report(spark: SparkSession, ratings: str, output: str) -> DataFrame:
    """Report the distribution of daily rating counts per user."""
    return reports.write_activity_distribution(
        _read_table(spark, "ratings", ratings), output
    ).orderBy("bin_no")


@command
def enrich(
    spark: SparkSession,
    links: str,
    responses: str,
    output: str,
    limit: int = DOCUMENT_LIMIT,
    unlimited: bool = False,
) -> DataFrame:
    """Write the metadata documents of linked movies as JSON Lines."""
    inputs = _read_lookup_tables(spark, links, responses)
    return enrichment.enrich_movies(*inputs, output, None if unlimited else limit)


@command
def enrich_most_rated(
    spark: SparkSession,
    ratings: str,
    links: str,
    responses: str,
    output: str,
    limit: int = DOCUMENT_LIMIT,
) -> DataFrame:
    """Write the metadata documents of the most rated movies as JSON Lines."""
    inputs = _read_table(spark, "ratings", ratings), *_read_lookup_tables(
        spark, links, responses
    )
    return enrichment.enrich_most_rated(*inputs, output, limit).orderBy("rank_no")


@command
def resume_enrichment(
    spark: SparkSession, links: str, responses: str, store: str
) -> DataFrame:
    """Append missing documents to a store, and show the document count per run."""
    documents = enrichment.resume_enrichment(
        *_read_lookup_tables(spark, links, responses), store
    )
    return documents.groupBy("run_no").count().orderBy("run_no")


@command
def metadata_table(
    spark: SparkSession, links: str, responses: str, output: str
) -> DataFrame:
    """Write the metadata documents as a typed table with one row per movie."""
    return enrichment.build_metadata_table(
        *_read_lookup_tables(spark, links, responses), output
    )


@command
def master_table(
    spark: SparkSession,
    movies: str,
    ratings: str,
    links: str,
    responses: str,
    database: str = DATABASE,
) -> DataFrame:
    """Rebuild the warehouse's movie master table with rating aggregates and metadata."""
    inputs = _read_table(spark, "movies", movies), _read_table(
        spark, "ratings", ratings
    )
    return enrichment.build_master_table(
        *inputs, *_read_lookup_tables(spark, links, responses), database
    )


@command
def train(
    spark: SparkSession, cleaned: str, model: str, output: str, k: int = 10
) -> DataFrame:
    """Train on 80 percent of the cleaned ratings, and save the model and top-k recommendations."""
    return recommending.train_and_recommend(spark, cleaned, model, output, k)


@command
def evaluate(
    spark: SparkSession, cleaned: str, model: str, user: int = recommending.SAMPLE_USER
) -> DataFrame:
    """Show a saved model's held-out RMSE and the top 7 recommendations for one user."""
    report = recommending.evaluate_model(
        csv_files.read_cleaned(spark, cleaned), model, user
    )
    return report.withColumns(
        {name: round_for_display(col(name), 4) for name in ("mean_rmse", "rmse")}
    )


@command
def tune(spark: SparkSession, cleaned: str, model: str) -> DataFrame:
    """Tune the rank and regularisation hyperparameters, and save the best model."""
    trials = recommending.tune_model(csv_files.read_cleaned(spark, cleaned), model)
    return trials.orderBy("setting_no")


@command
def recommend(
    spark: SparkSession, model: str, requests: str, output: str, k: int = 7
) -> DataFrame:
    """Write the top-k recommendations for each user in a requests table."""
    users = _read_table(spark, "recommendation_requests", requests)
    return overwrite_parquet(recommend_for(load_model(spark, model), users, k), output)


@command
def recommend_unseen(
    spark: SparkSession, cleaned: str, movies: str, model: str, output: str, k: int = 10
) -> DataFrame:
    """Write each user's top-k catalog recommendations, excluding movies they have rated."""
    inputs = csv_files.read_cleaned(spark, cleaned), _read_table(
        spark, "movies", movies
    )
    return recommending.serve_unseen(*inputs, model, output, k)


@command
def similar(spark: SparkSession, model: str, output: str, k: int = 10) -> DataFrame:
    """Write each movie's k nearest neighbours according to a saved model."""
    return overwrite_parquet(similar_movies(load_model(spark, model), k), output)


@command
def fold_in(spark: SparkSession, archive: str, model: str, output: str) -> DataFrame:
    """Write factor vectors for new users in the 'archive' stream's output, without retraining."""
    return recommending.serve_new_users(
        _read_archived_ratings(spark, archive), model, output
    ).users


@command
def refresh(spark: SparkSession, cleaned: str, archive: str, model: str) -> DataFrame:
    """Retrain a saved model, including the live ratings written by the 'archive' stream."""
    history = csv_files.read_cleaned(spark, cleaned)
    return recommending.refresh_model(
        history, _read_archived_ratings(spark, archive), model
    )


@command
def batch(
    spark: SparkSession, raw: str, output: str, database: str = DATABASE
) -> DataFrame:
    """Run the batch pipeline: clean, load the warehouse, train, recommend and evaluate."""
    return run_batch(spark, raw, output, database)


@command
def publish(spark: SparkSession, ratings: str, topic: str) -> None:
    """Publish ratings as JSON messages to kafka://<servers>/<name> or to a directory."""
    ingest.publish_ratings(_read_table(spark, "ratings", ratings), resolve_topic(topic))


@command
def stream(
    spark: SparkSession,
    job: str,
    topic: str,
    folder: str,
    drain: bool = False,
    from_oldest: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
    file_format: str = "text",
    lane_limit: int | None = None,
    lanes: int | None = None,
    max_early_seconds: int = MAX_EARLY_SECONDS,
    ratings: str = "",
    movies: str = "",
    model: str = "",
) -> DataFrame:
    """Run a streaming job, such as 'monitor', on kafka://<servers>/<name> or on a directory.

    By default, the job runs continuously from the latest offset. With --drain it processes the
    backlog, stops, and shows its result. Some jobs also require --ratings, --movies or --model.
    Each trigger reads at most --lane-limit messages per Kafka partition (1,200 by default, 0 for
    no limit); --lanes is the partition count. Event-time jobs exclude events timestamped more than
    --max-early-seconds after their arrival time.
    """
    job_class = _resolve_choice("job", job, STREAM_JOBS)
    job_kwargs = (
        {"model_path": _require_option("model", model)}
        if job_class is serving.EventScores
        else {}
    )
    if issubclass(job_class, ClockedJob):
        job_kwargs["max_early_seconds"] = max_early_seconds
    runner = job_class(spark, folder, **job_kwargs)
    if job_class is detectors.DailyDrops:
        runner.seed(
            _read_table(spark, "ratings", ratings), _read_table(spark, "movies", movies)
        )
    elif job_class in (serving.LatestRatings, serving.MovieTotals):
        runner.seed(_read_table(spark, "ratings", ratings))

    source = resolve_topic(topic, file_format, lane_limit, lanes)
    if drain:
        runner.drain(source.stream(spark))
    elif from_oldest:
        runner.run(source.stream(spark), trigger_seconds)
    else:
        runner.run(source.stream_from_newest(spark, folder), trigger_seconds)
    return runner.read()


@command
def intake(
    spark: SparkSession,
    topic: str,
    folder: str,
    outlet: str,
    lane_limit: int = DEFAULT_PARTITION_LIMIT,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Relay a topic's backlog to a Parquet folder that streams read, within a limit per lane."""
    consumer = RateLimitedConsumer(spark, folder, lane_limit)
    consumer.drain(
        resolve_topic(topic, "parquet"),
        FolderTopic(outlet).publish_batch,
        trigger_seconds,
    )
    return consumer.read().orderBy("trigger_no", "topic_partition")


@command
def rollover(
    spark: SparkSession, archive: str, table: str, cutoff: str, ratings: str = ""
) -> DataFrame:
    """Move 'rolling-archive' events that arrived before a cutoff date or time to a ratings table.

    A new table is seeded from --ratings, if provided.
    """
    rolling_archive = RollingArchive(spark, archive)
    history = RatingHistory(spark, table)
    cutoff_time = datetime.fromisoformat(cutoff)
    if ratings:
        history.seed(_read_table(spark, "ratings", ratings))
    result = roll_over(rolling_archive, history, cutoff_time)
    log.info(
        "The archive no longer needs its folders before batch_id=%d",
        result.first_live_batch,
    )
    return reconcile_daily_totals(rolling_archive, history).orderBy(
        desc("day_label"), "store_name"
    )


@command
def stream_result(spark: SparkSession, job: str, folder: str) -> DataFrame:
    """Show a streaming job's output so far, whether or not it is running."""
    return _resolve_choice("job", job, STREAM_JOBS)(spark, folder).read()


@command
def list_queries(spark: SparkSession) -> None:
    """List the named queries and their descriptions."""
    for name, function in sorted(named_queries().items()):
        print(f"{name:34}{inspect.getdoc(function)}")


@command
def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a named query on a dataset directory, optionally writing the result as Parquet."""
    result = _resolve_choice("query", name, named_queries())(spark, data_dir)
    return overwrite_parquet(result, output) if output else result


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    handler = COMMANDS[args.pop("command")]
    max_rows = args.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    spark = _create_spark_session(args.pop("web_ui"))
    try:
        result = handler(spark, **args)
    except (AnalysisException, ModelUnavailableError, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result is not None and max_rows:
        result.show(max_rows, truncate=60)
    return 0


def _create_spark_session(web_ui: bool) -> SparkSession:
    spark = SparkSession.builder.config("spark.ui.enabled", web_ui).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", epilog=__doc__.splitlines()[-1])
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
                subparser.add_argument(flag, type=arg_type, default=parameter.default)
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print (default: 50)"
        )
        subparser.add_argument(
            "--web-ui", action="store_true", help="serve Spark's web UI"
        )
    return parser


def _require_option(option: str, value: str) -> str:
    if not value:
        raise UsageError(f"This job needs --{option}")
    return value


def _read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    if (
        _require_option(table, path).rstrip("/").endswith(".csv")
        and table in _CSV_FORMATS_BY_TABLE
    ):
        return _CSV_FORMATS_BY_TABLE[table].read(spark, path)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _read_lookup_tables(
    spark: SparkSession, links: str, responses: str
) -> tuple[DataFrame, DataFrame]:
    return _read_table(spark, "movie_links", links), _read_table(
        spark, "metadata_responses", responses
    )


def _read_archived_ratings(spark: SparkSession, archive: str) -> DataFrame:
    return clean_ratings(landing.EventArchive(spark, archive).read())


def _resolve_choice(kind: str, name: str, choices: dict):
    if name not in choices:
        raise UsageError(
            f"Unknown {kind} {name!r}. Choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]
