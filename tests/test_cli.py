"""End-to-end CLI tests in which each command reads the output of earlier commands."""

import uuid

import pytest

from reeltally.cli import main
from reeltally.plans.directory import named_queries
from reeltally.plans.inputs import extract_rating_files
from reeltally.sources.tables import SCHEMAS, table_path
from tests.support import read_output_lines, write_lines


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Return a CLI runner that expands {out} and table name placeholders to paths."""
    paths = {name: table_path(small_dir, name) for name in SCHEMAS} | {"out": tmp_path}

    def run_command(command: str, status: int = 0) -> str:
        assert main([arg.format(**paths) for arg in command.split()]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_batch_is_idempotent_and_model_can_be_served(spark, run, small_dir, tmp_path):
    batch_command = f"batch {extract_rating_files(spark, small_dir)} {{out}} --database t{uuid.uuid4().hex}"
    run(batch_command)
    summary = spark.read.parquet(f"{tmp_path}/summary").first()
    run(batch_command)
    assert tuple(spark.read.parquet(f"{tmp_path}/summary").first()) == pytest.approx(
        tuple(summary)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/recommendations").count()
        == 10 * summary.n_users_served
    )

    assert f"|{round(summary.rmse, 4)}|" in run("evaluate {out}/cleaned {out}/model")
    run("recommend {out}/model {recommendation_requests} {out}/asked --k 3")
    run("recommend-unseen {out}/cleaned {movies} {out}/model {out}/unseen --k 3")
    run("similar {out}/model {out}/similar --k 3")
    for output_name in ("asked", "unseen", "similar"):
        assert set(
            spark.read.parquet(f"{tmp_path}/{output_name}").toPandas().rank_no
        ) == {1, 2, 3}

    run("stream archive {rating_messages} {out}/archive --drain --file-format parquet")
    run("fold-in {out}/archive {out}/model {out}/newcomers")
    assert not spark.read.parquet(f"{tmp_path}/newcomers").isEmpty()
    assert "|refreshed|" in run("refresh {out}/cleaned {out}/archive {out}/model")


def test_report_publish_and_monitor_from_csv_input(run, tmp_path):
    write_lines(
        tmp_path / "r.csv", ["userId,movieId,rating,timestamp", *["1,7,1.0,5"] * 3]
    )
    write_lines(
        tmp_path / "m.csv", ["movieId,title,genres", '7,"Harbor, The (1968)",War|Noir']
    )
    report = run("genre-report {out}/r.csv {out}/m.csv {out}/genres")
    assert "|decade|1960|1|3|1.0|" in report and "|genre|Noir|1|3|1.0|" in report
    assert "|user_day|1|1|" in run(
        "anomaly-report {out}/r.csv {out}/m.csv {out}/anomalies"
    )
    run("publish {out}/r.csv {out}/topic")
    assert "|low_rating|7|0|12|3|" in run(
        "stream monitor {out}/topic {out}/monitor --drain"
    )
    assert "|low_rating|7|0|12|3|" in run("stream-result monitor {out}/monitor")


def test_stream_consumes_intake_output(spark, run, small_dir):
    run(
        "intake {rating_messages} {out}/intake {out}/outlet --lane-limit 400 --trigger-seconds 0"
    )
    stdout = run(
        "stream ledger {out}/outlet {out}/ledger --drain --file-format parquet"
    )
    messages_by_partition = spark.read.parquet(
        table_path(small_dir, "rating_messages")
    ).groupBy("topic_partition")
    assert all(
        f"|{partition}|{n_messages}|" in stdout
        for partition, n_messages in messages_by_partition.count().collect()
    )


def test_enrich_respects_limit(run, tmp_path):
    run("enrich {movie_links} {metadata_responses} {out} --limit 4")
    assert len(read_output_lines(tmp_path / "documents")) == 4


def test_named_queries_are_listed_and_run(spark, run, small_dir, tmp_path):
    assert len(run("list-queries").splitlines()) == len(named_queries())
    run(f"query top_movies {small_dir} --output {tmp_path}")
    assert spark.read.parquet(str(tmp_path)).count() == 10


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("enrich {out}/links.csv {metadata_responses} {out}/documents", "links.csv"),
        ("evaluate {out} {out}/model", "No saved model"),
        ("stream score {out} {out}/job", "--model"),
        ("stream movie-totals {out} {out}/job", "--ratings"),
        ("stream monitor {out} {out}/job --lane-limit 5", "limit per lane"),
        ("query top_films {out}", "top_movies"),
    ],
)
def test_invalid_commands_log_descriptive_errors(run, caplog, line, complaint):
    run(line, status=1)
    assert complaint in caplog.text
