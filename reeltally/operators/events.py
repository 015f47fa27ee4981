"""The wire format of the streaming topic: one JSON object per rating, with no message key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    struct,
    substring_index,
    timestamp_seconds,
    to_json,
    when,
)

from reeltally.functions.json_fields import parse_single_object
from reeltally.functions.stars import finite_or_null
from reeltally.functions.times import valid_epoch_or_null

# The payload schema (field names are case-sensitive) and the corresponding column names.
PAYLOAD_FIELDS = "userId: bigint, movieId: bigint, rating: float, timestamp: bigint"
EVENT_COLUMNS = ("user_id", "movie_id", "rating", "ts")

# Nearly all payloads are canonical: exactly these fields, in this order, with plain numbers.
_INTEGER_PATTERN = " ?-?(?:0|[1-9][0-9]{0,18})"
_CANONICAL_PAYLOAD_PATTERN = (
    rf'\A\{{"userId":{_INTEGER_PATTERN}, ?"movieId":{_INTEGER_PATTERN}, ?'
    rf'"rating": ?[0-9]\.[0-9], ?"timestamp":{_INTEGER_PATTERN}\}}\z'
)


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into event columns and ``event_time``, for batch or streaming input.

    No rows are validated or dropped. Unparseable values become null, as do timestamps outside the
    years 1 to 9999, which would fail a streaming query. Canonical payloads take a fast path that
    splits on commas and returns the same values as the JSON parser.
    """
    payload = col("payload")
    fast_path = when(
        payload.rlike(_CANONICAL_PAYLOAD_PATTERN), array(_split_canonical_payload())
    )
    fields = inline(
        fast_path.otherwise(parse_single_object(payload, PAYLOAD_FIELDS))
    ).alias(*EVENT_COLUMNS)
    events = messages.select("*", fields).withColumn(
        "ts", valid_epoch_or_null(col("ts"))
    )
    return events.withColumn("event_time", timestamp_seconds("ts"))


def encode_events(ratings: DataFrame) -> DataFrame:
    """Serialize each row as a JSON ``payload``, omitting null fields and non-finite ratings."""
    event = struct("user_id", "movie_id", finite_or_null(col("rating")), "ts")
    return ratings.select(
        to_json(event.cast(f"struct<{PAYLOAD_FIELDS}>")).alias("payload")
    )


def _split_canonical_payload() -> Column:
    """Parse a canonical ``payload`` by extracting each value between its colon and delimiter."""
    delimiters = [(",", 1), (",", 2), (",", 3), ("}", 1)]
    values = [
        substring_index(substring_index("payload", *delimiter), ":", -1)
        for delimiter in delimiters
    ]
    return struct(*values).try_cast(f"struct<{PAYLOAD_FIELDS}>")
