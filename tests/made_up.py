"""Input tables for tests. All rows, including the deliberately corrupted lines, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
HUGE_ID = 999_999_999_999_999_999
HOT_USER, HOT_MOVIE = 7, 3

EDGE_CASE_MOVIES = [
    (31, None, None),
    (32, "", ""),
    (33, "Trailing Space (1995) ", "Drama|Drama|"),
    (34, '"Quoted", The [1931]', "war| War|War"),
    (35, "Wide Digits (１９９５)", "(unclassified)"),
    (36, "1984", "Sci-Fi"),
    (37, "Reel 2001🎞", "Ｚ|🎞|Western"),
    (38, "Never Rated (1916)", "Noir|Drama"),
    (39, "Never Rated Either", None),
    (HUGE_ID, "Huge Id (2020)", "Comedy"),
]


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows of the named input table as one Parquet file."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    arrays = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(columns)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _movies(rng: random.Random) -> list[tuple]:
    genres = ["War", "Sci-Fi", "Animation", "Western", "Drama", "Comedy"]
    return EDGE_CASE_MOVIES + [
        (
            movie,
            f"Film {movie % 27} ({1925 + 3 * (movie % 23)})",
            "|".join(rng.sample(genres, 1 + movie % 3)),
        )
        for movie in range(1, 31)
    ]


def _ratings(rng: random.Random, n_rows: int, users: range) -> list[tuple]:
    movies = [*range(1, 38), HUGE_ID, 404]

    def make_row(user: int | None = None, movie: int | None = None) -> tuple:
        user = user or rng.choice(users)
        movie = movie or rng.choice(movies)
        stars = round(2 * rng.gauss(2.4 + movie % 4 / 2 + user % 3 / 3, 0.7)) / 2
        return (
            user,
            movie,
            min(5.0, max(0.5, stars)),
            1_200_000_000 + rng.randrange(10**7),
        )

    rows = [make_row() for _ in range(n_rows)]
    rows += [make_row(movie=HOT_MOVIE) for _ in range(n_rows // 2)] + [
        make_row(user=HOT_USER) for _ in range(n_rows // 2)
    ]
    rows += [make_row(11, 5) for _ in range(n_rows // 4)] + [
        (12, 6, 4.0, 1_205_000_000)
    ] * (n_rows // 2)
    for rating in (None, math.nan, math.inf, -math.inf, 0.0, -1.0, 3.7, 10.0):
        rows += [
            (*make_row()[:2], rating, rated_at)
            for rated_at in (None, 0, 1_200_000_000_123)
        ] * 2
    return [*rows, make_row(user=HUGE_ID), (users[-1] + 1, 38, None, None)]


def _make_feed_and_requests(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def random_timestamp() -> datetime:
        return NEW_YEAR + timedelta(
            hours=rng.randrange(24 * 9), microseconds=rng.choice([0, 0, 1, -1])
        )

    def random_pair() -> tuple[int, int]:
        return (
            (11, 5)
            if rng.random() < 0.3
            else (rng.randrange(60, 95), rng.choice([*range(1, 41), 404]))
        )

    feed = []
    for event_id in range(1, 300):
        rated_at = rng.choice(
            [random_timestamp()] * 8
            + [None, datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)]
        )
        feed.append(
            (
                event_id,
                *random_pair(),
                rng.choice([None, math.nan, 0.0, 1.5, 3.0, 4.0, 5.0]),
                rated_at,
                random_timestamp(),
            )
        )
    feed.append(
        (300, 12, 6, 1.0, datetime.fromtimestamp(1_205_000_000.9, UTC), NEW_YEAR)
    )
    feed += rng.sample(feed, 40) + feed[-1:] * 100

    requests = [(*random_pair(), random_timestamp()) for _ in range(150)] + [
        (None, movie, random_timestamp()) for movie in (1, 1, 38, 39, 404, 405)
    ]
    for _, user, movie, _, rated_at, _ in feed[:60]:
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                -timedelta.resolution,
            ]
        )
        requests.append((user, movie, (rated_at or NEW_YEAR) - delay))
    return feed, [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_raw_lines(rows: list[tuple], bad_lines: list[str]) -> list[tuple]:
    lines = [
        "::".join("" if value is None else str(value) for value in row) for row in rows
    ]
    return list(enumerate(bad_lines + lines, start=1))


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all eight tables with hot user, movie and pair keys, a heavily duplicated row, and edge-case values."""
    rng = random.Random(5)
    movies = _movies(rng)
    ratings = _ratings(rng, 500, range(1, 80))
    feed, requests = _make_feed_and_requests(rng)
    bad_ratings = [
        "\N{BYTE ORDER MARK}1::2::3::4",
        "",
        "user::movie::rating::time",
        " 007 :: 2 :: 4 :: NA ",
        "1::2::3,5::4",
        "1::2::3.::4",
        "1::2::3",
        "1::2::3::4::5",
        "1::2::3:::4",
        "1::2::3::::4",
        "1:::2::3::4",
        "1::2::3::4\r",
        "1\t::2::3::4",
        "1::２::3::4",
        "1234567890123456789::2::3::4",
        "1::2::3::" + "#" * 5000,
    ]
    bad_movies = [
        "",
        "id::title::genres",
        " 001 ::A Copy (1999)::War",
        "2::Zed::",
        "41::A::B (1990)::War",
        "42",
        "42",
    ]
    profiles = [
        (
            user,
            rng.choice(["F", "M", None]),
            rng.choice([-1, 0, 19, 35, 999, None]),
            rng.choice(["cook", "Cook ", None]),
        )
        for user in range(5, 90)
    ]
    return {
        "rating_lines": _make_raw_lines(ratings, bad_ratings),
        "movie_lines": _make_raw_lines(movies, bad_movies),
        "ratings": ratings,
        "validation_ratings": [
            *_ratings(rng, 150, range(1, 90)),
            (1, 38, 3.0, None),
            (1, 405, 3.0, None),
        ],
        "movies": movies,
        "rating_feed": feed,
        "prediction_requests": requests,
        "user_profiles": profiles,
    }


def make_tables_without_training_data() -> dict[str, list[tuple]]:
    """Generate a catalogue, validation ratings and requests with no valid training ratings."""
    return {
        "rating_lines": [(1, "not a rating")],
        "ratings": [(1, 1, None, 5), (2, 1, math.nan, None)],
        "validation_ratings": [(1, 1, 4.0, 6)],
        "movies": [(1, "Only Film (1999)", "Drama")],
        "prediction_requests": [(1, 1, 1, NEW_YEAR), (2, None, 2, NEW_YEAR)],
    }
