"""Quality classifier using logistic regression on hashed word n-grams, trained with FTRL.

Training uses iterative parameter mixing. In each epoch, every shard runs online updates from the
same global state, and Spark averages the per-shard deltas. Shard assignment and row order are
hash-based, so the model is independent of the cluster and the input partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from reeltally.llm.documents import (
    TILE_BYTES,
    apply_text_kernel,
    broadcast_model,
    sanitize_text,
)
from reeltally.llm.kernels.arrays import Ragged
from reeltally.llm.kernels.ftrl import FtrlSettings, FtrlState, featurize, sigmoid
from reeltally.sources.scratch import Workspace

DEFAULT_SETTINGS = FtrlSettings()
DEFAULT_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature, followed by the bias term."""

    weights: np.ndarray
    settings: FtrlSettings

    def __call__(self, texts: Ragged) -> pa.Array:
        """Score a tile of texts using one sparse dot product per text."""
        features, values = featurize(texts, self.settings)
        margins = (
            features.sums(self.weights[features.values] * values) + self.weights[-1]
        )
        return pa.array(sigmoid(margins))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = DEFAULT_SETTINGS,
    max_examples: int = 20_000,
    shard_examples: int = 2_500,
    epochs: int = 3,
) -> QualityModel:
    """Train a quality classifier on `labels` (``doc_id`` and a 0/1 ``quality`` column).

    At most `max_examples` labels are used, sampled uniformly by a hash of their id. Labels with
    nulls or no matching document are dropped, and duplicates count as separate examples. With no
    training examples, the model scores every text 0.5.
    """
    spark = docs.sparkSession
    valid_labels = labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    state = FtrlState(
        np.zeros(settings.n_weights), np.zeros(settings.n_weights), settings
    )
    with Workspace() as workspace:
        texts = docs.select("doc_id", sanitize_text())
        examples = workspace.store(texts.join(broadcast(sampled_labels), "doc_id"))
        n_shards = max(1, math.ceil(examples.count() / shard_examples))
        for epoch in range(epochs):
            row_hash = xxhash64(lit(epoch), "doc_id", "label", "text")
            sharded = examples.select(pmod(row_hash, n_shards).alias("shard"), "*")
            ordered = sharded.repartition(n_shards, "shard").sortWithinPartitions(
                "shard", row_hash
            )
            train_fn = partial(_train_shards, start=broadcast_model(spark, state))
            deltas = ordered.mapInArrow(train_fn, "feature bigint, z double, n double")
            totals = deltas.groupBy("feature").sum("z", "n").toArrow()
            features, z_delta, n_delta = (
                column.to_numpy() for column in totals.columns
            )
            state.z[features] += z_delta / n_shards
            state.n[features] += n_delta / n_shards
    return QualityModel(state.weights(), settings)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if score >= `threshold`).

    The score uses the full text and no other input. Texts with no words are scored by the bias
    term alone.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, preserving all columns."""
    return docs.where(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return apply_text_kernel(docs.sparkSession, model, "double")


def _train_shards(
    batches: Iterator[pa.RecordBatch], start: Broadcast
) -> Iterator[pa.RecordBatch]:
    global_state: FtrlState = start.value
    for _, examples in groupby(
        _iter_examples(batches, global_state.settings), itemgetter(0)
    ):
        state = replace(global_state, z=global_state.z.copy(), n=global_state.n.copy())
        for _, features, values, label in examples:
            state.learn(features, values, label)
        z_delta = state.z - global_state.z
        n_delta = state.n - global_state.n
        changed = np.flatnonzero(z_delta)
        yield pa.record_batch(
            {"feature": changed, "z": z_delta[changed], "n": n_delta[changed]}
        )


def _iter_examples(
    batches: Iterator[pa.RecordBatch], settings: FtrlSettings
) -> Iterator[tuple]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        labels = batch["label"].to_numpy()
        for rows, texts in Ragged.of_bytes(batch["text"]).tiles(TILE_BYTES):
            features, values = featurize(texts, settings)
            yield from zip(
                shards[rows], features, Ragged(values, features.offsets), labels[rows]
            )
