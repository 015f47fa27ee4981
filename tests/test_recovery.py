"""Tests that multi-stage jobs produce the same results after executor loss."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reeltally.operators.components import find_connected_components
from reeltally.plans.inputs import load_clean_history
from reeltally.recommender import training
from reeltally.recommender.model import AlsSettings
from tests.faults import losing_executors
from tests.support import to_multiset
from tests.test_training import get_model_vectors


def test_executor_loss_triggers_recomputation(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    df = spark.range(100, numPartitions=2).mapInArrow(count_rows, "id bigint")
    for n_groups in range(9, 2, -1):
        df = df.groupBy((col("id") % n_groups).alias("key")).agg(
            F.sum("id").alias("id")
        )
    with losing_executors(spark, pause_seconds=0):
        assert sum(row.id for row in df.collect()) == 4_950
    assert n_computed.value > 100


def test_connected_components_recover_from_executor_loss(spark):
    chain = spark.range(1, 8).withColumn("before", col("id") - 1)
    with losing_executors(spark):
        assert to_multiset(find_connected_components(chain)) == to_multiset(
            (node, 0) for node in range(1, 8)
        )


@pytest.mark.usefixtures("as_if_large")
def test_training_with_sharded_hot_keys_recovers_from_executor_loss(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(training, "block_count", lambda *_: 3)
    ratings = load_clean_history(spark, awkward_dir)
    settings = AlsSettings(rank=5, iterations=2)
    baseline = get_model_vectors(training.train_als(ratings, settings))
    with losing_executors(spark):
        recovered = get_model_vectors(training.train_als(ratings, settings))
    np.testing.assert_allclose(recovered.users, baseline.users, atol=1e-4)
    np.testing.assert_allclose(recovered.movies, baseline.movies, atol=1e-4)
