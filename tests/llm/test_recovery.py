"""Test that operators that shuffle return the same rows after executor data is lost mid-query."""

import pytest
from pyspark.sql import functions as F

from reeltally.llm import queries
from tests.faults import losing_executors
from tests.support import to_multiset, session_settings


def round_scores(df):
    return df.withColumn("score", F.round("score", 6)) if "score" in df.columns else df


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.near_duplicate_classes,
        queries.predicted_languages,
        queries.stored_token_stream,
    ],
    ids=lambda query: query.__name__,
)
def test_executor_loss_does_not_change_results(spark, small_dir, query):
    baseline = to_multiset(round_scores(query(spark, small_dir)))
    no_broadcast_settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_settings), losing_executors(spark):
        assert to_multiset(round_scores(query(spark, small_dir))) == baseline
