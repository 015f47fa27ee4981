"""A small edge-case dataset for the tests. All of it is synthetic, including the corrupted text.

It covers ids at both ends of the 64-bit range, timestamps from year 1 to 9999, a hot movie and a
hot user with about a third of the ratings each, many exact duplicates, and every kind of malformed
field.
"""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from reeltally.sources.tables import SCHEMAS, table_path
from tests.support import (
    SECONDS_PER_DAY,
    build_line_archive_rows,
    create_arrow_table,
    utc_datetime,
    payload,
)

YEAR_1 = -62_135_596_800
YEAR_9999 = 253_402_300_799
NOON_TS = 1_577_966_400

USER_IDS = [24, -(2**63), 2**63 - 1, -1, 0, *(2**40 + 1_024 * n for n in range(75))]
MOVIE_IDS = [2**63 - 1, -(2**63), -7, 0, *(2**33 * n + 5 for n in range(1, 47))]
NEW_USER_IDS = [5_000 + n for n in range(15)]
HOT_USER, HOT_MOVIE = USER_IDS[1], MOVIE_IDS[0]


def write_dataset(folder: Path, empty: bool = False) -> str:
    """Write all input tables to `folder`, with no rows if `empty` is set."""
    rng = random.Random(7)
    tables = {
        "ratings": _generate_ratings(rng),
        "rating_lines": _generate_rating_lines(rng),
        "rating_messages": _generate_rating_messages(rng),
        "movies": _generate_movies(),
        "movie_lines": _generate_movie_lines(),
        "movie_links": _generate_movie_links(),
        "metadata_responses": _generate_metadata_responses(rng),
        "recommendation_requests": _generate_recommendation_requests(),
        "link_lines": _generate_link_lines(),
        "misdated_messages": _generate_misdated_messages(rng),
    }
    for name in SCHEMAS:
        rows = [] if empty else tables[name]
        pq.write_table(create_arrow_table(name, rows), table_path(str(folder), name))
    return str(folder)


def _generate_rating_value(rng: random.Random, user_id: int, movie_id: int) -> float:
    """Generate a generally high rating, modeling two user groups with opposite preferences."""
    likes_movie = (user_id // 1_024 + movie_id // 2**33) % 2
    return 3.0 + 1.5 * likes_movie + rng.choice([0, 0, 0.5])


def _generate_typical_rating(
    rng: random.Random, ts: int, user_ids: list[int] = USER_IDS
) -> tuple:
    user_id = HOT_USER if rng.random() < 1 / 3 else rng.choice(user_ids)
    movie_id = (
        HOT_MOVIE if rng.random() < 1 / 3 else rng.choice(MOVIE_IDS[:6] * 6 + MOVIE_IDS)
    )
    return user_id, movie_id, _generate_rating_value(rng, user_id, movie_id), ts


def _inject_nulls(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        tuple(None if rng.random() < 0.4 else value for value in row) for row in rows
    ]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rows = [
        _generate_typical_rating(
            rng, rng.randrange(-400 * SECONDS_PER_DAY, 900 * SECONDS_PER_DAY)
        )
        for _ in range(5_000)
    ]
    rows += [
        _generate_typical_rating(rng, ts)
        for ts in (YEAR_1, YEAR_9999, -1, 0, -SECONDS_PER_DAY, 2_000 * SECONDS_PER_DAY)
    ]
    rows += _inject_nulls(rng, rows[:150])
    for rating in (math.nan, math.inf, -math.inf, -1.0, 0.0, -0.0, 0.4, 3.7, 5.1, 10.0):
        rows.append((USER_IDS[2], rng.choice(MOVIE_IDS), rating, -3))
    rows += [(USER_IDS[2], MOVIE_IDS[8], 4.0, -5)] * 118
    rows += [(USER_IDS[3], 999, math.nan, 7), (USER_IDS[3], 998, 5.0, None)]
    user_groups = [
        USER_IDS[60:72],
        USER_IDS[50:61],
        USER_IDS[40:51],
        USER_IDS[:3] + USER_IDS[20:30],
        USER_IDS[75:76],
    ]
    for day, (movie_id, user_ids) in enumerate(zip(MOVIE_IDS, user_groups), start=-2):
        rows += [
            (user_ids[n % len(user_ids)], movie_id, 1.0, day * SECONDS_PER_DAY + n)
            for n in range(32)
        ]
        rows += [
            (None, movie_id, 0.5, day * SECONDS_PER_DAY),
            (77 + day, movie_id, 0.5, day * SECONDS_PER_DAY),
        ]
    rng.shuffle(rows)
    return rows


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    header = "userId,movieId,rating,timestamp"
    valid_lines = [
        ",".join(map(str, _generate_typical_rating(rng, n))) for n in range(900)
    ]
    edge_case_lines = [
        *(
            "",
            "   ",
            ",,,",
            header,
            header,
            "1",
            "1,2",
            "1,2,3",
            "1,2,3,4,5,6",
            "1;2;3.0;4",
        ),
        *(
            " 1 , 2 , 3.5 , 4 ",
            "+1,-2,+.5,-4",
            "1,2,5.,4",
            "1,2,3,5,4",
            '"1",2,3.0,4',
            '1,"2,3,4',
        ),
        *(
            "1,2,NaN,4",
            "1,2,Infinity,4",
            "1,2,1e99,4",
            "1,2,4f,4",
            "1,2,0x1p2,4",
            "1,\\N,3.0,4",
        ),
        *(
            "1.0,2,3.0,4",
            "1,2e0,3.0,4",
            f"{2**63},2,3.0,4",
            "1,,9.5,4",
            "#1,2,3.0,4",
            "٣,2,3.0,4",
        ),
        *("1,2,0.4,4", "1,2,5.1,4", "1,2,3.7,soon", "1,2,2.0,4," + "long " * 2_000),
        *("\t", " \t ", "5,6,4.0,7" + ",x" * 25_000),
    ]
    files = {
        "a.csv": [header, *valid_lines[:700], *edge_case_lines],
        "_opens with data.csv": valid_lines[700:800],
        "opens/blank.csv": ["", *valid_lines[800:], *valid_lines[:1] * 50],
        "only header.csv": [header],
    }
    return build_line_archive_rows(files)


def _generate_rating_messages(rng: random.Random) -> list[tuple]:
    events = []
    for _ in range(900):
        arrival = NOON_TS + rng.uniform(-300, 300)
        lag = rng.choice([0, 0, 0, 1, -2, 11, 12, 23, 24, 25, 60, SECONDS_PER_DAY])
        events.append(
            (
                arrival,
                _generate_typical_rating(
                    rng, int(arrival) - lag, USER_IDS + NEW_USER_IDS
                ),
            )
        )
    for n in range(240):
        arrival = NOON_TS - 60 + n / 2
        event = (rng.choice(USER_IDS[:5]), rng.choice(MOVIE_IDS[1:4]), 1.0)
        events.append((arrival, (*event, int(arrival) - rng.choice([0, 0, 13, 30]))))
    for ts in (YEAR_1, -13, -1):
        events += [
            (NOON_TS - 400, (USER_IDS[n % 2 * n], MOVIE_IDS[5], 1, ts))
            for n in range(10)
        ]
    events += [(NOON_TS + 400, (USER_IDS[3], MOVIE_IDS[5], 1.0, YEAR_9999))] * 6
    events += [
        (NOON_TS + 12 * n, (USER_IDS[9], None, None, NOON_TS + 1_000 + 12 * n))
        for n in range(30, 36)
    ]
    events += zip(
        [NOON_TS] * 60, _inject_nulls(rng, [event for _, event in events[900:960]])
    )
    messages = [
        (arrival, payload(*event)) for arrival, event in events + events[:1] * 80
    ]
    valid_json = payload(1, 2, 1.0, NOON_TS)
    malformed = [
        None,
        "",
        "ping",
        "{}",
        "null",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + " x",
    ]
    malformed += [valid_json + ",null] junk", valid_json + ",{}]"]
    wrong_types = [
        payload("1", 2.0, "1.0", NOON_TS + 0.5),
        payload(2**63, True, [1], {"timestamp": 1}),
    ]
    messages += [
        (NOON_TS, text)
        for text in [*malformed, *wrong_types, valid_json.lower(), f" {valid_json}\n"]
    ]
    rng.shuffle(messages)
    partitions = [0, 0, 0, 1, 7]
    return [
        (n - 9, rng.choice(partitions), utc_datetime(arrived_at), text)
        for n, (arrived_at, text) in enumerate(messages)
    ]


def _generate_misdated_messages(rng: random.Random) -> list[tuple]:
    midnight, messages = NOON_TS + SECONDS_PER_DAY // 2, []
    for _ in range(900):
        arrival = (
            midnight + rng.choice([0, SECONDS_PER_DAY]) + rng.randrange(-40, 40) / 2
        )
        clock_skew = rng.choice([0, 0, 0, -13, -30, 30, 60, 61, 400 * SECONDS_PER_DAY])
        event = (
            *rng.choices([1, 2, 2, None], k=2),
            1.0,
            math.floor(arrival) + clock_skew,
        )
        messages.append((utc_datetime(arrival), payload(*event)))
    messages += [
        (utc_datetime(NOON_TS), None),
        (utc_datetime(NOON_TS), payload(None, None, None, YEAR_9999)),
    ]
    return [(n, 0, *message) for n, message in enumerate(messages)]


def _generate_link_lines() -> list[tuple]:
    header = "movieId,registryId,externalId"
    lines = [
        *(
            "1,0007,042",
            "007,n/a,N/A",
            "2",
            "3,,",
            " \t4 , 05 , 6 \t",
            '"5","0,1",2',
            "6;1;2",
        ),
        *(
            "",
            "\t",
            " \t ",
            header,
            f"{2**63},1,2",
            "8,01,02" + ",x" * 25_000,
            *["9,09,é"] * 60,
        ),
        "x,1,2",
    ]
    return build_line_archive_rows(
        {"a.csv": [header, *lines], "b.csv": ["10,first,line", "11,011,"]}
    )


def _generate_recommendation_requests() -> list[tuple]:
    user_ids = [*USER_IDS[:9], *NEW_USER_IDS[:3], 24, 24, None, 404]
    return [
        (n, user_id, utc_datetime(NOON_TS + n)) for n, user_id in enumerate(user_ids)
    ]


def _generate_movies() -> list[tuple]:
    titles = [
        *(
            "A (1999)",
            "B (1984) (2004)",
            "2046 Harbor (1968)",
            "C (2007-)",
            "D （2001）",
            None,
        ),
        *(
            "E (1920)",
            "F (2015)",
            "G (1919)",
            "H (2016)",
            " I (0042) ",
            "J (١٩٩٩)",
            "K (19999)",
        ),
    ]
    genres = [
        *(
            "Drama",
            "Drama|Drama",
            "Comedy|Drama|",
            "(no genres listed)",
            None,
            "",
            "drama| Noir",
        ),
        *("War|(no genres listed)|Comedy", "Épopée|War"),
    ]
    catalog_ids = MOVIE_IDS[:-3] + [999, 12_345]
    return [
        (m, titles[n % len(titles)], genres[n % len(genres)])
        for n, m in enumerate(catalog_ids)
    ]


def _generate_movie_lines() -> list[tuple]:
    header = "movieId,title,genres"
    lines = [
        *(
            f"{MOVIE_IDS[0]},A (1999),Drama",
            f"{MOVIE_IDS[1]},First try,",
            f"{MOVIE_IDS[1]},,Second try",
        ),
        *(
            f'"{MOVIE_IDS[4]}","D （2001）",""',
            '1,"Say ""Hi"", Sam (2001)",A|B',
            "2, padded , x ",
        ),
        *(
            '3,"Back\\slash\\",C\\',
            "4",
            "5,Short",
            "6,T,G,extra",
            ",No id,G",
            "tbd,Word id,G",
        ),
        *(
            "",
            "  ",
            header,
            f"{2**63},Too large,G",
            '7,"""",","',
            "8,null,NULL",
            "9,#hash,\\N",
        ),
        *("\t", '13,"Wide, very",G' + ',"x"' * 25_000, '14,"' + 'a""' * 25_000 + '",G'),
    ]
    return build_line_archive_rows(
        {"a.csv": [header, *lines, *["10,Copy,G"] * 60], "b.csv": ["11,First,G", "12"]}
    )


def _generate_movie_links() -> list[tuple]:
    valid_links = [
        (movie_id, f"{n:07d}", str(n)) for n, movie_id in enumerate(MOVIE_IDS[:36])
    ]
    edge_case_links = [
        (movie_id, None, link)
        for movie_id, link in zip(MOVIE_IDS[36:], [None, "", "n/a", " 1", "1"])
    ]
    return valid_links + edge_case_links + [(70_000 + n, "0", "2") for n in range(220)]


def _generate_metadata_responses(rng: random.Random) -> list[tuple]:
    base_metadata = {
        "title": 'A "quoted" 제목',
        "original_language": "ko",
        "release_date": "2012-02-29",
        "runtime": 0,
        "budget": 2**40,
        "revenue": -1,
        "popularity": 3,
        "vote_average": 6.5,
        "vote_count": 10,
        "genres": [{"id": 1, "name": "Drama"}, {"name": "War"}, {"name": "Drama"}],
        "collection": {"id": 4, "name": "Set"},
    }
    overrides = [
        *(
            {},
            {
                "title": 5,
                "runtime": "98",
                "budget": 1.5,
                "popularity": "1",
                "genres": "Drama",
            },
        ),
        *(
            {"title": None, "collection": None, "genres": []},
            {"collection": {"name": 1}},
        ),
        *(
            {
                "genres": [{"name": 1}, 2, None, {"name": ""}, {"name": "Noir"}],
                "vote_count": 0,
            },
        ),
        *(
            {"release_date": day}
            for day in ("2013-02-29", "2012-1-2", "", "0001-01-01", 20120102)
        ),
        *(
            {"vote_average": None, "original_language": {"a": "b"}},
            {"vote_count": 2**62},
        ),
    ]
    bodies = [
        json.dumps(base_metadata | override, indent=n % 2 or None)
        for n, override in enumerate(overrides)
    ]
    failures = [
        (404, bodies[0]),
        (None, None),
        (200, None),
        (200, "[]"),
        (200, "<html>"),
    ]
    failures += [
        (200, bodies[0][:-1]),
        (200, bodies[0] + "}"),
        (503, ""),
        (200, "{},{}]<html>"),
    ]
    responses = [(str(n), 200, body) for n, body in enumerate([*bodies, "{}"])]
    responses += [
        (str(rng.randrange(14, 26)), 200, rng.choice(bodies)) for _ in range(40)
    ]
    responses += [(str(rng.randrange(32)), *rng.choice(failures)) for _ in range(90)]
    responses += [("", 200, bodies[0]), ("unlinked", 200, bodies[0])]
    fetch_times = [
        utc_datetime(1_576_454_400 + offset)
        for offset in (-SECONDS_PER_DAY, -1, 0, 0, SECONDS_PER_DAY)
    ]
    return [
        (n, key, rng.choice(fetch_times), *response)
        for n, (key, *response) in enumerate(responses)
    ]
