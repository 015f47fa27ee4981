"""Tests for the stored output and resume logic of the enrichment jobs."""

import json
import uuid
from datetime import date

import pytest

from reeltally.jobs import enrichment
from reeltally.operators.metadata import summarize_crawl_health, flatten_metadata
from tests.support import (
    SECONDS_PER_DAY,
    utc_datetime,
    to_multiset,
    create_df,
    read_output_lines,
)

# Synthetic responses from the metadata service.
DOCUMENT = {
    "title": 'Say "Hi"\n안녕',
    "collection": None,
    "unknown": [{"deep": [1.5, None]}],
}
METADATA_RESPONSES = [
    (1, "a", utc_datetime(10), 200, '{"title": "Outdated"}'),
    (2, "a", utc_datetime(20), 200, json.dumps(DOCUMENT, indent="\t")),
    (3, "a", utc_datetime(30), 200, '{"title": "Cut o'),
    (4, "b", utc_datetime(10), 429, None),
    (5, "c", utc_datetime(10), 200, " { } "),
    (6, "d", utc_datetime(40), 200, '{"title": "Last"}'),
]


@pytest.fixture
def links(spark):
    external_ids = ["a", None, "b", "c", "d", "never asked"]
    return create_df(
        spark,
        "movie_links",
        [
            (movie_id, None, external_id)
            for movie_id, external_id in enumerate(external_ids, start=1)
        ],
    )


@pytest.fixture
def responses(spark):
    return create_df(spark, "metadata_responses", METADATA_RESPONSES)


def test_stores_full_documents_and_excludes_failures_from_limit(
    spark, links, responses, tmp_path
):
    assert (
        enrichment.enrich_movies(links, responses, str(tmp_path), limit=None).count()
        == 3
    )
    enrichment.enrich_movies(links, responses, str(tmp_path), limit=2)
    documents = map(json.loads, read_output_lines(tmp_path / "documents"))
    assert {document.pop("movie_id"): document for document in documents} == {
        1: DOCUMENT,
        4: {},
    }
    failures_df = spark.read.parquet(f"{tmp_path}/failed_lookups")
    assert to_multiset(failures_df) == to_multiset(
        [(3, "b", 1, 429), (6, "never asked", 0, None)]
    )


def test_limit_prioritizes_most_rated_movies(spark, links, responses, tmp_path):
    ratings_df = create_df(
        spark, "ratings", [(1, 3, 4.0, 0)] * 3 + [(1, 5, 4.0, 0), (1, 4, None, 0)]
    )
    enrichment.enrich_most_rated(ratings_df, links, responses, str(tmp_path), limit=2)
    assert {json.loads(line)["movie_id"] for line in read_output_lines(tmp_path)} == {
        5,
        1,
    }


def test_resume_adds_only_missing_movies(spark, links, responses, tmp_path):
    def resume(responses_df):
        stored_df = enrichment.resume_enrichment(links, responses_df, str(tmp_path))
        return to_multiset(stored_df.select("movie_id", "response_id", "run_no"))

    assert resume(
        create_df(spark, "metadata_responses", METADATA_RESPONSES[:1])
    ) == to_multiset([(1, 1, 1)])
    expected = to_multiset([(1, 1, 1), (4, 5, 2), (5, 6, 2)])
    assert resume(responses) == expected

    # Simulate the second run being interrupted just before writing its success marker.
    (tmp_path / "run_no=2" / "_SUCCESS").unlink()
    assert resume(responses) == expected
    assert resume(responses) == expected


def test_master_table_is_overwritten_in_warehouse(spark, links, responses):
    database = f"test_{uuid.uuid4().hex}"
    ratings_df = create_df(spark, "ratings", [(1, 1, 4.0, 0)])
    for movie in [(7, "Dropped", None), (1, "Kept (1999)", "War")]:
        movies_df = create_df(spark, "movies", [movie])
        enrichment.build_master_table(movies_df, ratings_df, links, responses, database)
    stored_df = spark.table(f"{database}.{enrichment.MASTER_TABLE}")
    assert to_multiset(stored_df) == to_multiset(
        [(1, "Kept (1999)", "War", 1999, 1, 4.0, None, None, None)]
    )


def test_flatten_metadata_handles_duplicate_json_keys(spark):
    # Synthetic JSON documents mapped to their expected genre and collection names.
    expected_names = {
        '{"genres": [{"id": 1, "id": 2, "name": "A"}, 7, {"name": "B"}]}': (
            "A|B",
            None,
        ),
        '{"genres": [{"name": "A", "name": "B"}, {"name": 5}, null]}': ("B", None),
        '{"collection": {"id": 1, "id": 1, "name": "C"}, "genres": [{"name": "A"}]}': (
            "A",
            "C",
        ),
        '{"collection": {"name": "C", "name": 3}, "genres": {"a": 1, "a": 2}}': (
            None,
            None,
        ),
        '{"collection": [{"name": "C", "name": "D"}]}': (None, None),
        json.dumps({"genres": '[{"name": "A"}]', "collection": '{"name": "C"}'}): (
            None,
            None,
        ),
    }
    docs_df = create_df(
        spark, "movie_id bigint, body string", enumerate(expected_names)
    )
    flattened_df = flatten_metadata(docs_df).select(
        "movie_id", "genre_names", "collection_name"
    )
    assert to_multiset(flattened_df) == to_multiset(
        (movie_id, *names) for movie_id, names in enumerate(expected_names.values())
    )


def test_crawl_health_counts_each_attempt_under_one_outcome(spark):
    same_day_rows = [
        (7, "e", utc_datetime(60), 404, None),
        (8, "e", utc_datetime(SECONDS_PER_DAY - 1), None, None),
    ]
    next_day_rows = [(9, "e", utc_datetime(SECONDS_PER_DAY), 503, "{}")]
    health_df = summarize_crawl_health(
        create_df(
            spark,
            "metadata_responses",
            METADATA_RESPONSES + same_day_rows + next_day_rows,
        )
    )
    assert to_multiset(health_df) == to_multiset(
        [
            (date(1970, 1, 1), 8, 4, 1, 1, 1, 1, 0, 6),
            (date(1970, 1, 2), 1, 0, 0, 0, 0, 0, 1, 1),
        ]
    )
