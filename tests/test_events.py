"""Tests for event payload decoding and topic sources."""

import json
from unittest.mock import Mock

import pytest

from reeltally.operators.events import EVENT_COLUMNS, decode_events
from reeltally.sources.topics import FolderTopic, KafkaTopic, resolve_topic
from tests.support import utc_datetime, create_df, payload

NULL_EVENT = (None, None, None, None)

# Synthetic payloads, mostly malformed, mapped to their expected decoded events.
EXPECTED_BY_PAYLOAD = {
    '{"userId":1,"movieId":2,"rating":3.5,"timestamp":4}': (1, 2, 3.5, 4),
    ' {"timestamp" : 4, "x": {"rating": 1}, "rating": 35e-1, "userId": 1}\n': (
        1,
        None,
        3.5,
        4,
    ),
    '{"\\u0075serId": 1, "rating": 1}': (1, None, 1.0, None),
    '{"userid": 1, "movieId": 2}': (None, 2, None, None),
    payload("7", 2, "1.0", 5.0): (None, 2, None, None),
    payload(2**63, -(2**63), None, -1): (None, -(2**63), None, -1),
    payload([1], {"a": 2}, True, 5): (None, None, None, 5),
    payload(1, 2, "NaN", 1_577_840_000_000): (1, 2, None, None),
    '{"userId": 01, "movieId": 2, "rating": 3.5, "timestamp": 4}': NULL_EVENT,
    '{"userId": 1, "movieId": 2, "rating": NaN, "timestamp": 4}': NULL_EVENT,
    payload(1, 2, 3.5, 4)[:-1]: NULL_EVENT,
    payload(1, 2, 3.5, 4) + "}": NULL_EVENT,
    payload(1, 2, 3.5, 4) + "," + payload(1, 2, 3.5, 4): NULL_EVENT,
    f"[{payload(1, 2, 3.5, 4)}]": NULL_EVENT,
    "{'userId': 1}": NULL_EVENT,
    "": NULL_EVENT,
    None: NULL_EVENT,
}


def decode(spark, payloads) -> list[tuple]:
    events = decode_events(create_df(spark, "payload string", zip(payloads)))
    return [tuple(row) for row in events.select(*EVENT_COLUMNS).collect()]


def test_invalid_fields_and_malformed_payloads_decode_to_null(spark):
    assert (
        dict(zip(EXPECTED_BY_PAYLOAD, decode(spark, EXPECTED_BY_PAYLOAD)))
        == EXPECTED_BY_PAYLOAD
    )


def test_decodes_only_payloads_python_parses_as_single_json_object(spark):
    def parse_user_id(text):
        try:
            return json.loads(text)["userId"]
        except (ValueError, TypeError):
            return None

    suffixes = [
        "",
        " ",
        ",{}]",
        ",null] junk",
        "]",
        ",",
        ',{"end_mark":""}]',
        ',{"x":[1',
        ",{}",
        '"',
    ]
    payloads = [
        prefix + payload(1, 2, 1.0, 5) + suffix
        for prefix in ("", "[", "{},")
        for suffix in suffixes
    ]
    assert [event[0] for event in decode(spark, payloads)] == list(
        map(parse_user_id, payloads)
    )


def test_canonical_and_noncanonical_layouts_decode_identically(spark):
    integers = [
        "0",
        "-0",
        "-1",
        "007",
        "+1",
        "",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63) - 1),
    ]
    ratings = [f"{tenths / 10}" for tenths in range(100)] + [
        "1",
        "1.",
        ".5",
        "-1.0",
        "1.00",
    ]
    canonical = [
        f'{{"userId":{pad}{n},{pad}"movieId":{pad}5,{pad}"rating":{pad}{r},{pad}"timestamp":{n}}}'
        for n in integers
        for r in ratings
        for pad in ("", " ")
    ]
    assert decode(spark, canonical) == decode(spark, [f" {text}" for text in canonical])


def test_address_resolves_to_kafka_or_folder_topic():
    assert resolve_topic("kafka://a:1,b:2/ratings") == KafkaTopic("a:1,b:2", "ratings")
    assert resolve_topic("s3a://bucket/topic", "parquet") == FolderTopic(
        "s3a://bucket/topic"
    )
    with pytest.raises(ValueError, match="<topic>"):
        resolve_topic("kafka://a:1")


def test_kafka_rate_limit_applies_per_partition():
    common = {"kafka.bootstrap.servers": "a:1", "startingOffsets": "latest"}
    assert resolve_topic("kafka://a:1/ratings", n_lanes=4).stream_options("latest") == [
        common
        | {"assign": f'{{"ratings": [{partition}]}}', "maxOffsetsPerTrigger": "1200"}
        for partition in range(4)
    ]
    unlimited = resolve_topic("kafka://a:1/ratings", lane_limit=0)
    assert unlimited.stream_options("latest") == [common | {"subscribe": "ratings"}]


def test_rejects_unenforceable_rate_limit():
    with pytest.raises(ValueError, match="number of lanes"):
        resolve_topic("kafka://a:1/ratings").stream_options("latest")
    with pytest.raises(ValueError, match="limit per lane"):
        resolve_topic("folder", lane_limit=5)


def test_kafka_records_get_unique_message_ids(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    encoded = payload(1, 2, 3.5, 4).encode()
    # Synthetic records: one valid, one corrupt and one with a null value.
    records = [
        (encoded, 0, 1, utc_datetime(5)),
        (b"\xff\xfe", 1, 0, utc_datetime(5)),
        (None, 1, 1, utc_datetime(5)),
    ]
    session = Mock(sparkContext=Mock(defaultParallelism=64))
    reader = session.readStream.format("kafka").options()
    reader.load.return_value = create_df(spark, schema, records)
    events = decode_events(KafkaTopic("a:1", "ratings", None).stream(session)).collect()
    reader.load.assert_called_once_with(minPartitions=64)
    assert len({event.message_id for event in events}) == 3
    assert [event.user_id for event in events] == [1, None, None]
