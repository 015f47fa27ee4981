import math
import zlib

import numpy as np
import pytest

from reeltally.llm.kernels.ftrl import FtrlSettings, FtrlState, featurize
from reeltally.llm.quality import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from reeltally.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_dataset_rows,
    generate_text,
    texts_to_ragged,
)
from tests.support import to_multiset

# Synthetic examples: odd IDs are prose and even IDs are low-quality text.
EXAMPLES = [
    (n, generate_text(40, n) if n % 2 else generate_text(40, n).replace(" ", "### "))
    for n in range(200)
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (5, None), (7, 1), (7, 1), (10**9, 0)]
    labels_df = create_labels_df(
        spark, [(n, n % 2) for n in range(100)] + edge_case_labels
    )
    return train_quality_model(
        create_documents_df(spark, EXAMPLES + EDGE_CASE_ROWS[:2]),
        labels_df,
        shard_examples=40,
    )


def test_weight_update_matches_ftrl_proximal_reference():
    settings = FtrlSettings(feature_bits=2, alpha=0.5, l1=0.05, l2=0.1)
    state = FtrlState(np.zeros(5), np.zeros(5), settings)
    z, n = [0.0] * 5, [0.0] * 5

    def compute_weight(i):
        if abs(z[i]) <= settings.l1:
            return 0.0
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return -(z[i] - math.copysign(settings.l1, z[i])) / denominator

    for example, label in [
        ({0: 0.6, 1: 0.8}, 1),
        ({1: 1.0}, 0),
        ({0: 0.99, 3: 0.01}, 1),
    ] * 4:
        state.learn(np.array(list(example)), np.array(list(example.values())), label)
        x = example | {4: 1.0}
        w = {i: compute_weight(i) for i in x}
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            g = error * x[i]
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / settings.alpha * w[i]
            )
            n[i] += g * g
    np.testing.assert_allclose(state.weights(), [compute_weight(i) for i in range(5)])
    assert state.weights()[3] == 0


def test_features_are_l2_normalized_and_batch_independent():
    features, values = featurize(texts_to_ragged(EDGE_CASE_TEXTS), FtrlSettings())
    np.testing.assert_allclose(
        features.sums(values**2), [0, 0, 0] + [1] * (len(EDGE_CASE_TEXTS) - 3)
    )
    for text, batched_features in zip(EDGE_CASE_TEXTS, features):
        assert (
            featurize(texts_to_ragged([text]), FtrlSettings())[0].values.tolist()
            == batched_features.tolist()
        )


def test_filters_unseen_documents_by_quality(spark, model):
    unseen_df = create_documents_df(spark, EXAMPLES[100:])
    assert to_multiset(filter_by_quality_score(unseen_df, model)) == to_multiset(
        unseen_df.where("doc_id % 2 = 1")
    )


def test_score_uses_full_text(model):
    clean_score, noisy_suffix_score = model(
        texts_to_ragged(
            [generate_text(900, 1), f"{generate_text(900, 1)} {EXAMPLES[0][1] * 200}"]
        )
    )
    assert noisy_suffix_score.as_py() < 0.3 < clean_score.as_py()


def test_handles_edge_case_rows_and_empty_input(spark, model):
    scores = score_quality(create_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_training_is_independent_of_partitioning(spark):
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(200)])
    docs_df = create_documents_df(spark, EXAMPLES)
    baseline_model, repartitioned_model = (
        train_quality_model(df, labels_df, max_examples=90, shard_examples=40, epochs=2)
        for df in (docs_df, docs_df.repartition(5))
    )
    np.testing.assert_allclose(
        baseline_model.weights, repartitioned_model.weights, atol=1e-9
    )


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = train_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert set(empty_model(texts_to_ragged(EDGE_CASE_TEXTS)).to_pylist()) == {0.5}


def test_held_out_accuracy_on_sample_dataset(spark, medium_dir):
    labels = dict(read_dataset_rows(medium_dir, "labels", "doc_id", "quality"))
    scores = quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.97
