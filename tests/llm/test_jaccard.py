import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from reeltally.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_duplicate_clusters,
    similarity_join,
)
from reeltally.llm.kernels.count_tree import N_GROUPS, CountTree, Points
from reeltally.llm.kernels.shingles import JoinSettings
from reeltally.llm.queries import near_duplicate_classes
from reeltally.llm.shingle_table import shingled
from reeltally.llm.similarity_search import find_top_candidate_pairs, materialize_blocks
from reeltally.operators.components import find_connected_components
from reeltally.session import SHUFFLE_PARTITIONS
from reeltally.sources.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_dataset_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_multiset, session_settings

TINY_CELL_SETTINGS = JoinSettings(page_bytes=20_000, scout_size=3, cell_size=16)
SMALL_TASK_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.reeltally.maxRowsPerKey": "400",
}


def shingles_of(text):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_links(texts):
    shingle_sets = list(map(shingles_of, texts))
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    intersection_sizes = Counter(
        pair for rows in inverted_index.values() for pair in combinations(rows, 2)
    )
    candidates = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in intersection_sizes.items()
    )
    return [link for link in candidates if 100 * link[2] >= 75 * link[3]]


def brute_force_classes(rows):
    clusters = [{row} for row in range(len(rows))]
    for a, b, *_ in brute_force_links([text for _, text in rows]):
        merged = clusters[a] | clusters[b]
        for row in merged:
            clusters[row] = merged
    for (doc_id, text), cluster in zip(rows, clusters):
        ids = {rows[row][0] for row in cluster} - {None}
        yield doc_id, len(shingles_of(text)), min(ids, default=None)


def apply_random_edits(text, n_edits, rng, new_words=("x", "y", "z")):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(new_words)
    return " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Near-duplicates above and below the threshold, a long chain, and texts sharing a passage."""
    rng = random.Random(0)
    chain = generate_text(200, 1).split()
    passage = generate_text(30, 2)
    texts = [
        apply_random_edits(generate_text(70, 3 + n % 3), rng.randint(1, 3), rng)
        for n in range(180)
    ]
    texts += [" ".join(chain[start : start + 40]) for start in range(0, 160, 4)]
    texts += [
        f"{generate_text(n % 12, 100 + n)} {passage}" for n in range(1, 60) if n % 12
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 50))) for _ in range(80)]
    return list(enumerate(rng.sample(sorted(set(texts)), len(set(texts))), start=1000))


def test_count_tree_returns_exactly_the_pairs_satisfying_the_bound():
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.5, (6, N_GROUPS))[rng.integers(6, size=400)]
    counts = (counts * (rng.random(counts.shape) < 0.87)).astype(np.uint8)
    rows = np.arange(400)
    sizes = counts.sum(axis=1, dtype=np.int64)
    points = Points(rows % 3, rows // 4, rows, sizes, sizes, 0 * sizes, counts)
    actual = [
        pair
        for *endpoints, _ in CountTree(points, rows).search(rows, 75)
        for pair in zip(*endpoints)
    ]
    expected = [
        (a, b)
        for a, b in combinations(rows, 2)
        if a % 3 == b % 3 and a // 4 != b // 4
        if 175 * np.minimum(counts[a], counts[b]).sum() >= 75 * (sizes[a] + sizes[b])
    ]
    assert len(expected) > 500 and sorted(actual) == expected


def test_similar_pairs_match_brute_force(spark, families):
    links = brute_force_links([text for _, text in families])
    with session_settings(spark, SMALL_TASK_SETTINGS):
        actual = find_similar_pairs(
            create_documents_df(spark, families), TINY_CELL_SETTINGS
        )
    assert len(links) > 300 and to_multiset(actual) == to_multiset(
        (a + 1000, b + 1000, *n) for a, b, *n in links
    )


@pytest.mark.parametrize(
    ("layout", "limits"),
    [(JoinSettings(), {}), (TINY_CELL_SETTINGS, SMALL_TASK_SETTINGS)],
)
def test_clusters_match_brute_force(spark, families, layout, limits):
    long_text = generate_text(90_000, 5)
    at_threshold = [
        (50, "a b c d e f g"),
        (51, "A B C D E F G h"),
        (52, "b c d e f g h i"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *families,
        *at_threshold,
        (60, long_text),
        (61, f"{long_text} more"),
        (62, "É"),
    ]
    rows += [
        (63, "é"),
        (None, "word"),
        *((5000 + n, families[0][1]) for n in range(500)),
    ]
    with session_settings(spark, limits):
        clusters = find_duplicate_clusters(create_documents_df(spark, rows), layout)
    assert to_multiset(clusters) == to_multiset(brute_force_classes(rows))


def test_link_counts_match_brute_force(spark, families):
    rows = [
        *EDGE_CASE_ROWS,
        *families,
        *((5000 + n, families[n % 9][1]) for n in range(60)),
    ]
    links = brute_force_links([text for _, text in rows])
    n_links = Counter(row for link in links for row in link[:2])
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        ids_by_text[text or ""].add(doc_id)
    expected = [
        (
            *cluster_row,
            n_links[row],
            min(ids_by_text[rows[row][1] or ""] - {None}, default=None),
        )
        for row, cluster_row in enumerate(brute_force_classes(rows))
    ]
    with session_settings(spark, SMALL_TASK_SETTINGS):
        assert to_multiset(
            similarity_join(create_documents_df(spark, rows), TINY_CELL_SETTINGS)
        ) == to_multiset(expected)


def test_shuffle_partitions_scale_with_corpus_and_are_restored(spark, families):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    docs = create_documents_df(spark, families)
    with Workspace() as workspace, shingled(
        docs, JoinSettings(page_bytes=700), workspace
    ) as (_, shingle_sets):
        assert int(spark.conf.get(SHUFFLE_PARTITIONS)) > int(original_partitions)
        assert to_multiset(shingle_sets.select("size")) == to_multiset(
            (len(shingles_of(text)),) for _, text in families
        )
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions


def test_large_cluster_is_connected_by_linear_number_of_pairs(spark):
    rng = random.Random(0)
    original = generate_text(150, 1)
    near_duplicates = [
        apply_random_edits(original, 2, rng, [f"new{n}"]) for n in range(2000)
    ]
    docs = create_documents_df(spark, enumerate([*near_duplicates, original]))
    with Workspace() as workspace, shingled(docs, JoinSettings(), workspace) as (
        _,
        shingle_sets,
    ):
        blocks = materialize_blocks(shingle_sets, JoinSettings(), workspace)
        pairs = workspace.store(
            find_top_candidate_pairs(shingle_sets, blocks, JoinSettings())
        )
        assert pairs.count() <= 2 * len(near_duplicates)
        assert [
            n
            for _, n in find_connected_components(pairs)
            .groupBy("root")
            .count()
            .collect()
        ] == [2000]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(80, 1)
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (5, text),
        (8, "alone"),
        (None, "nameless"),
    ]
    duplicate_rows = [
        (5, text),
        (6, text),
        (7, f"{text} more"),
        (None, text.upper()),
        (9, "ALONE"),
    ]
    actual = drop_near_duplicates(
        create_documents_df(spark, duplicate_rows + expected_rows)
    )
    assert to_multiset(actual) == to_multiset(create_documents_df(spark, expected_rows))


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(create_documents_df(spark, [])).isEmpty()


def test_clusters_match_brute_force_on_sample_dataset(spark, medium_dir):
    expected = brute_force_classes(
        read_dataset_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(near_duplicate_classes(spark, medium_dir)) == to_multiset(
        expected
    )
