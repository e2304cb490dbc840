"""Small input datasets for tests. All rows are synthetic, including the malformed CSV lines and review texts."""

import random
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reelrank import limits
from reelrank.sources.files import Folder

_ID = pa.int64()
_TEXT = pa.string()
_MOMENT = pa.timestamp("us", "UTC")
_VECTOR = pa.list_(pa.float64())
_LINES_SCHEMA = {"line_id": _ID, "file_name": _TEXT, "line_no": _ID, "line": _TEXT}
SCHEMAS = {
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": _TEXT},
    "ratings": {
        "user_id": _ID,
        "movie_id": _ID,
        "rating": pa.float64(),
        "ts": pa.int32(),
    },
    "movie_tags": {"user_id": _ID, "movie_id": _ID, "tag": _TEXT, "ts": pa.int32()},
    "movies_csv": _LINES_SCHEMA,
    "ratings_csv": _LINES_SCHEMA,
    "tags_csv": _LINES_SCHEMA,
    "reviews": {
        "review_id": _ID,
        "movie_id": _ID,
        "user_id": _ID,
        "stars": pa.int32(),
        "posted_at": _MOMENT,
        "body": _TEXT,
    },
    "lexicon": {"word": _TEXT, "freq": _ID, "is_stop": pa.bool_()},
    "movie_vectors": {"movie_id": _ID, "features": _VECTOR},
    "user_vectors": {"user_id": _ID, "features": _VECTOR},
    "page_requests": {
        "request_id": _ID,
        "user_id": _ID,
        "movie_id": _ID,
        "requested_at": _MOMENT,
    },
}

# Disable broadcast joins and lower the task limits so that even a few hundred rows are sharded, split and salted.
TIGHT_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.TASK_BYTES.name: 12_000,
    limits.BROADCAST_BYTES.name: 3_000,
    limits.MAX_SCORES_PER_TASK.name: 1 << 16,
    limits.MAX_ROWS_PER_KEY.name: 24,
}

HIGHEST_ID, LOWEST_ID = 2**63 - 1, -(2**63)
NOON_UTC = datetime(2003, 12, 1, 12, tzinfo=UTC)

EDGE_CASE_MOVIE_LINES = [
    '11,"President, The (1995)",Comedy|Drama',
    '171,"""Great"" Cats (1998)",Musical',
    "x9,bad id,Drama",
    "12,short",
    '+13,"",',
    '"-14", padded ,War|war ,extra',
    '15,"back\\slash\\",Drama|Brand-New',
    '16,"""",#Drama',
    '17,"a"",""b",null',
    "9223372036854775808,too big,Drama",
    " 18,padded id,Drama",
    "#19,no comment,Drama",
    "movieId,title,genres",
    "",
    " \t",
    ",",
    "500,first,Drama",
    "500,second,Comedy|War",
    "501,only new terms,Brand-New",
    "1,Movie 1 (1991),Drama",
]
EDGE_CASE_RATING_LINES = [
    "1,7,4.5,1000000000",
    "1,7,4.5,1000000000",
    '"2","7","4","2147483647"',
    "3,7, 4.5e0 ,-2147483648",
    "3,8,.5,0",
    "3,9,5.,+7",
    "4,7,NaN,5",
    "4,7,Infinity,5",
    "4,7,1e999,5",
    "4,7,4d,5",
    "4,7,0x1p2,5",
    '4,7,"3,5",5',
    "5,12.0,3,5",
    "5,7,10,2147483648",
    "5,7,-1,2003-11-02 20:15:00",
    "5,3,0.25,1072915199",
    "guest,7,3,5",
    ",,,",
    "6,7",
    "900,901,2.5,950000000,web",
    "userId,movieId,rating,timestamp",
    "  ",
]
EDGE_CASE_TAG_LINES = [
    '1,7,"dark, funny",5',
    "1,7,dark,funny,5",
    "1,7,   ,5",
    "1,7,,5",
    '1,7,"say ""hi""",5',
    "1,,Été 好看 😀,",
    "userId,movieId,tag,timestamp",
    "",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_input_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def read_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def read_valid_ratings(folder: str) -> list[tuple]:
    """Return ``(user_id, movie_id, rating)`` for the rows where all three are non-null."""
    return [row[:3] for row in read_rows(folder, "ratings") if None not in row[:3]]


def make_line_rows(**files: list[str]) -> list[tuple]:
    """Build ``(line_id, file_name, line_no, line)`` rows, prepending a header line to each file."""
    numbered = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(["header", *lines], 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered, 1)]


def write_csv(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in ["header", *lines]), encoding="utf-8"
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def stopped_before_publishing(table_name: str, skip: int = 0) -> Iterator[None]:
    """Inject a failure between writing and publishing the table's rows, and assert that the enclosed job raises."""
    original_publish = Folder.publish_text
    attempts = []

    def failing_publish(folder: Folder, name: str, text: str) -> None:
        if name.startswith(f"{table_name}/"):
            attempts.append(name)
            if len(attempts) > skip:
                raise RuntimeError("stopped by the test")
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates and extreme values, skewed so one value fills about a third of a column."""
    rng = random.Random(5)

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def make_vector_rows(ids: list[int]) -> list[tuple]:
        common_vector = [rng.gauss(0.3, 1) for _ in range(32)]
        edge_cases = [
            [0.0] * 32,
            [3 * value for value in common_vector],
            [-value for value in common_vector],
        ]
        sampled = [
            (
                common_vector
                if rng.random() < 1 / 3
                else [rng.gauss(0.3, 1) for _ in range(32)]
            )
            for _ in ids
        ]
        return list(zip(ids, sampled[:4] + edge_cases + sampled[4:]))

    movie_ids = [7, *range(1, 7), *range(8, 70), 0, -3, HIGHEST_ID, LOWEST_ID]
    user_ids = [*range(1, 40), 0, -8, HIGHEST_ID, LOWEST_ID]
    rated_ids = [*movie_ids[:-8], *movie_ids[-4:], 900, None]
    rater_ids = [*user_ids, None]
    genre_names = [
        "Action",
        "Comedy",
        "War",
        "Postwar",
        "Children",
        "Children's",
        "Sci-Fi",
        "Film Noir",
        "DRAMA",
        "Été",
        "好",
    ]
    edge_case_genres = [
        None,
        "",
        "|",
        "(no genres listed)",
        "(No Genres Listed)|War",
        " War | war|",
        "|Drama",
        "a\tb\vc  d",
    ]
    genres = [
        "Drama",
        *edge_case_genres,
        *("|".join(rng.sample(genre_names, rng.randint(1, 4))) for _ in range(25)),
    ]
    edge_case_titles = {
        2: None,
        3: "",
        4: "Twin (1999)  ",
        5: "Twin (1999)  ",
        6: "(2001) early",
        8: "line end (2001)\n",
    }
    rating_values = [
        4.0,
        *(half_stars / 2 for half_stars in range(1, 11)),
        0.0,
        -1.0,
        10.0,
        3.25,
        None,
    ]
    timestamps = [
        10**9,
        0,
        -1,
        2**31 - 1,
        -(2**31),
        951868799,
        951868800,
        None,
        *range(10**9, 10**9 + 10**7, 400_000),
    ]
    tags = [
        "fun",
        " FUN ",
        "so\t bad",
        "so bad",
        "ÉTÉ",
        "été",
        "",
        " ",
        None,
        "好",
        "😀",
        *(f"t{n}" for n in range(30)),
    ]
    words = [
        "好看",
        "好",
        "看",
        "电影",
        "电",
        "影院",
        "难看",
        "的",
        "不好看",
        "院",
        "新",
        "good",
        "BAD",
        "a1",
        "\u0130\u212aé",
    ]
    separators = ["", "", "", "", " ", "，", "\r\n", "\u3000", "😀"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, 12))
        )
        for _ in range(60)
    ]
    bodies = [*texts, None, "", " \u3000\n", "!!!", "好看" * 3000]
    bodies += [skewed_choice(bodies) for _ in range(90)]
    reviews = [
        (
            review_id,
            skewed_choice(rated_ids[:12] + [900, None]),
            skewed_choice(rater_ids),
            skewed_choice([5, 1, 2, 3, 4, 0, 9, None]),
            NOON_UTC,
            body,
        )
        for review_id, body in zip([LOWEST_ID, HIGHEST_ID, *range(-5, 200)], bodies)
    ]
    requests = [
        (
            request_id,
            skewed_choice(rater_ids[::2] + [None, 777]),
            skewed_choice(rated_ids),
            NOON_UTC,
        )
        for request_id in range(90)
    ]
    return {
        "movies": [
            (
                movie_id,
                edge_case_titles.get(movie_id, f"Movie {movie_id} (1991)"),
                genre,
            )
            for movie_id, genre in zip(
                movie_ids, genres[:1] + genres + ["Drama"] * len(movie_ids)
            )
        ],
        "ratings": [
            (
                skewed_choice(rater_ids),
                skewed_choice(rated_ids),
                skewed_choice(rating_values),
                skewed_choice(timestamps),
            )
            for _ in range(1000)
        ]
        + [(2, 7, 5.0, 10**9)] * 500
        + [(3, movie_id, 3.0, 0) for movie_id in movie_ids[:-6]]
        + [(50, 68, None, 5), (51, 69, 0.0, 5)],
        "movie_tags": [
            (
                skewed_choice(rater_ids),
                skewed_choice(rated_ids),
                skewed_choice(tags),
                skewed_choice(timestamps),
            )
            for _ in range(300)
        ],
        "movies_csv": make_line_rows(
            first=EDGE_CASE_MOVIE_LINES[:-3], second=EDGE_CASE_MOVIE_LINES[-3:]
        ),
        "ratings_csv": make_line_rows(
            first=EDGE_CASE_RATING_LINES, second=EDGE_CASE_RATING_LINES[:4]
        ),
        "tags_csv": make_line_rows(first=EDGE_CASE_TAG_LINES),
        "reviews": reviews + reviews[:20] + reviews[:1] * 80,
        "lexicon": [
            (word, 10 + 7 * n, word in ("的", "a1"))
            for n, word in enumerate(words[:10] + ["good", "a1"])
        ]
        + [(chr(0x5000 + n) * 2, 1, False) for n in range(80)],
        "movie_vectors": make_vector_rows([*movie_ids[:55], *movie_ids[-3:], 900, 901]),
        "user_vectors": make_vector_rows([*user_ids[::2], 777]),
        "page_requests": requests + requests[:10] + requests[:1] * 50,
    }
