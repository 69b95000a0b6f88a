"""Small input tables covering edge cases and data quality issues. All data, including corrupt text, is synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cinelake.schemas import TABLE_SCHEMAS

HUGE_ID = 2**40 + 7
MOVIES = [*range(1, 25), 0, -3, 8012, HUGE_ID]
DOCUMENT_IDS = [*range(101, 131), 0, HUGE_ID]
TITLES = [
    "Tolvane",
    "Tolvan",
    "tolvâne",
    "The Quolth",
    "A+B (x",
    "Ёлка 🎬",
    " pad ",
    'a "b", \\c',
    "l1\r\nl2",
    "",
    None,
]
DATES = [
    "1999-03-04",
    "1999-12-31",
    "2004-02-29",
    "1874-12-09",
    "1999-9-1",
    "1999-02-30",
    "1999",
    "",
    None,
]
KEYWORD_NAMES = [
    "road trip",
    "Road Trip",
    "summer",
    " summer",
    "fjörd",
    "a",
    "b",
    "c",
    "",
    None,
]
TEXTS = ["a road, a trip; a summer", "Summer 2\tsummer", "fjörd\nb c", "!!!", "", None]
# Covers the epoch, dates in another year's ISO week, the last second of a leap day, and gaps of about 30 minutes.
EPOCH_SECONDS = [
    0,
    -1,
    1,
    1451606400,
    1456790399,
    1546214400,
    1546216200,
    1546218001,
    1548892800,
    1710037800,
    None,
]
# DST gap: 02:00-03:00 on this date does not exist in the test session's time zone.
CRAWL_START = datetime(2024, 3, 10)
CRAWL_OFFSETS = [
    0,
    -1e-6,
    9000,
    9000.000001,
    9009.999999,
    9010,
    3595,
    3604,
    86400,
    4 * 86400 - 1,
    4 * 86400 + 43200,
]

MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    " { \n } ",
    "[1]",
    '"text"',
    "null",
    '{"id": 101, "title": "cut',
    '{"id": 101} trailing',
    '{"id": 101}{"id": 102}',
    "{'id': 101}",
    '{"id": "101", "title": "id is text"}',
    '{"id": 101.0}',
    '{"ID": 101, "success": false}',
    '{"id": 102, "title": 5, "budget": "7", "revenue": 1.5, "vote_average": 7}',
    '{"id": 104, "keywords": [], "reviews": {"results": 3}}',
    '{"id": 103, "title": {"a": 1}, "vote_average": "7.5"}',
    '{"id": 105, "keywords": {"keywords": [null, 4, {"name": 1}]}, "x": null}',
]
MALFORMED_PAGES = [
    None,
    '{"results": [{"id": 101}',
    '{"results": {"id": 101}, "total_pages": 9}',
    '{"results": [{"id": 104}], "total_pages": "9"}',
    '{"results": [], "total_pages": 9}',
]
DELIVERY = {
    "ratings/a.csv": [
        "userId,movieId,rating,timestamp",
        *(
            "1,1,4.5,1710037800",
            "1,1,4.5,1710037800",
            "2,1,5,1710037801",
            "900,1,.5,7",
            "901,2,5.5,7",
            "902,2,3,0",
        ),
        *(
            "",
            ",,,",
            "1,2,3.5",
            "1,2,3.5,4,5",
            "x,2,3.5,4",
            "1,2,four,4",
            " 1,2,3.5,4",
            "1,2,1e0,4",
            "1,2,NaN,4",
        ),
        *(
            '"903","2","3.5","4"',
            '1,2,"3,5",4',
            "99999999999999999999,2,3.5,4",
            "-4,0003,3.0,9",
        ),
    ],
    "ratings/b c.csv": [
        "userId,movieId,rating,timestamp\r",
        "904,1,2.0,5\r",
        "\r",
        "904,1,2.0,\r",
    ],
    "ratings/header-only.csv": ["userId,movieId,rating,timestamp"],
    "tags/a.csv": [
        "userId,movieId,tag,timestamp",
        *(
            '1,1,"a, ""b""",5',
            "1,1,back\\,5",
            '1,1,"back\\",5',
            '1,1,"",5',
            "1,1, x ,5",
            "1,1,movieId,5",
            "1,1,#é,",
        ),
        *('1,1,"open,5', '1,1,mid"quote,5', '1,1,"a"b,5', '1,1,"a\rb",5'),
    ],
    "tags/reordered.csv": ["tag,timestamp,movieId,userId", "late,9,2,1"],
    "movies/a.csv": [
        "movieId,title,genres",
        '7,"The ""Big"", One (1999)",Drama|War',
        "8,,",
        "8,,",
        "9,Short",
    ],
    "links/a.csv": [
        "movieId,imdbId,tmdbId",
        "7,0000123,",
        "8,tt9,108",
        "9,01,1.0",
        "10,1,1",
        "10,2,2",
        ",3,3",
        "99,,",
    ],
    "notes/a.csv": ["movieId,note", "1,ignored"],
}
CORRECTIONS = {
    "movies/a.csv": [
        '"genres","movieId","title"',
        '"War","7","Renamed"',
        '"genres","movieId","title"',
        ",8,A",
        ",8,B",
    ],
    "movies/misnamed.csv": ["movieId,name,genres", "2,Not read,War"],
    "links/a.csv": [
        "movieId,imdbId,tmdbId",
        "7,1,101",
        '8,"open,102',
        "99999999999999999999,1,1",
    ],
}


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence]) -> str:
    """Write all input tables as Parquet from tuples or dicts. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Generate rows for all input tables, using low-cardinality values to produce many ties and duplicates."""
    rng = Random(seed)
    choice = rng.choice
    documents = _with_duplicates(rng, [_random_document(rng) for _ in range(45)] + [{}])
    return {
        "ratings": _random_ratings(rng),
        "user_tags": _with_duplicates(
            rng,
            [
                (
                    choice(range(6)),
                    choice(MOVIES[:5]),
                    choice(KEYWORD_NAMES + TEXTS),
                    choice(EPOCH_SECONDS),
                )
                for _ in range(120)
            ],
        ),
        "movie_catalog": [
            (movie_id, _random_catalog_title(rng), _random_genres(rng))
            for movie_id in [*MOVIES[1:], *range(40, 60)]
        ],
        "movie_links": [
            (
                movie_id,
                choice(
                    [None, "", "101", "0101", f"0{movie_id // 2}", f"0{movie_id // 2}"]
                ),
                choice([*DOCUMENT_IDS, None, 7]),
            )
            for movie_id in [*MOVIES[:3], *MOVIES[5:], *range(70, 80)]
        ],
        "csv_lines": [
            (path, line_no, line)
            for path, lines in DELIVERY.items()
            for line_no, line in enumerate(lines, 1)
        ][::-1],
        "catalog_lines": [
            (path, line_no, line)
            for path, lines in CORRECTIONS.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "movie_docs": documents,
        "doc_changes": _random_changes(rng, documents),
        "fetch_log": _random_responses(rng),
        "change_pages": _random_pages(rng),
        "id_export": [
            {"id": choice([*DOCUMENT_IDS, None, 900, 901])} for _ in range(50)
        ],
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_ratings(rng: Random) -> list[tuple]:
    scores = [0.5, 2.25, 3.5, 4.0, 4.0, 4.5, 4.5, 5.0, 5.0, 5.0] * 4 + [
        None,
        -1.0,
        0.0,
        5.5,
        float("nan"),
    ]
    rows = [
        (
            user_id,
            movie_id,
            rng.choice(scores),
            rng.choice(EPOCH_SECONDS + EPOCH_SECONDS[2:-1] * 2),
        )
        for user_id in [*range(-1, 110), HUGE_ID]
        for popularity_rank, movie_id in enumerate([*MOVIES, 999])
        for _ in range(2)
        if rng.random() < 2.5 / (popularity_rank + 2 + user_id % 3)
    ]
    rng.shuffle(rows)
    return _with_duplicates(
        rng, rows + [(500, 1, 3.0, 5), (500, 777, 3.0, 6), (501, 778, 1.0, 9)]
    )


def _random_document(rng: Random) -> dict:
    choice = rng.choice
    keywords = [
        choice([{"id": choice([1, None]), "name": choice(KEYWORD_NAMES)}] * 9 + [None])
        for _ in range(choice([1, 1, 5, 7]))
    ]
    reviews = [
        {
            "id": choice(["r", None]),
            "author": choice(["ann", "Ann", "", None]),
            "content": choice(TEXTS),
        },
        None,
    ] * 2
    return {
        "id": choice([*DOCUMENT_IDS, None]),
        "title": choice(TITLES),
        "release_date": choice(DATES + DATES[:2]),
        "budget": choice([None, 0, 10, 40, 2**33]),
        "revenue": choice([None, 0, 5, 40, 2**34]),
        "vote_average": choice([None, 0.0, 6.1, 7.3, 8.0, 11.0]),
        "vote_count": choice([None, 0, 10, 10, 300]),
        "tagline": choice(TEXTS),
        "overview": choice(TEXTS),
        "keywords": choice(
            [{"keywords": keywords}] * 6 + [{"keywords": []}, {"keywords": None}, None]
        ),
        "reviews": choice(
            [{"results": reviews}] * 3 + [{"results": []}, {"results": None}, None]
        ),
    }


def _random_catalog_title(rng: Random) -> str | None:
    title = rng.choice([*TITLES, "Quolth, The", "TOLVANES", "Ёлки"])
    return title and title + rng.choice(
        [" (1999)", " (1999)", " (1999) ", " (Other) (1999)", " ((1999))", ""]
    )


def _random_genres(rng: Random) -> str | None:
    return rng.choice(
        [
            "Drama",
            "Drama|War",
            "War|War",
            "|Comedy||drama",
            "Comedy",
            "(no genres listed)",
            "",
            None,
        ]
    )


def _random_changes(rng: Random, documents: list[dict]) -> list[dict]:
    payloads = (
        [_random_document(rng) for _ in range(20)] + rng.sample(documents, 10) + [{}]
    )
    changes = [
        {
            "line_id": line_id,
            "file_day": date(2024, 2, 27) + timedelta(days=rng.choice([0, 2, 3, 5])),
            "arrived_at": CRAWL_START + timedelta(days=rng.randrange(4), hours=2.5),
            **rng.choice(payloads),
        }
        for line_id in rng.sample(range(1000), 45)
    ]
    return [
        *changes,
        {"line_id": -1, "file_day": date(2024, 2, 28), "arrived_at": CRAWL_START},
    ]


def _random_responses(rng: Random) -> list[tuple]:
    def random_payload() -> str:
        fields = {
            name: value
            for name, value in _random_document(rng).items()
            if rng.random() < 0.9
        }
        extra_fields = {"runtime": rng.choice([90, "90", None, 1.5, [1], True])}
        text = json.dumps(
            fields | extra_fields,
            indent=rng.choice([None, 1, "\t"]),
            ensure_ascii=rng.random() < 0.5,
        )
        return rng.choice(["", " ", "\n"]) + text.replace(
            "\n", rng.choice(["\n", "\r\n"])
        )

    def random_timestamp() -> datetime:
        return CRAWL_START + timedelta(
            seconds=rng.choice(CRAWL_OFFSETS + CRAWL_OFFSETS[-1:] * 4)
        )

    successes = [
        (rng.choice(DOCUMENT_IDS[:20]), 200, random_timestamp(), random_payload())
        for _ in range(70)
    ]
    malformed = [
        (rng.choice(DOCUMENT_IDS[:20]), 200, random_timestamp(), text)
        for text in MALFORMED_PAYLOADS * 2
    ]
    failures = [
        (
            rng.choice(DOCUMENT_IDS),
            rng.choice([404, 429, 503]),
            random_timestamp(),
            '{"id": 1}',
        )
        for _ in range(50)
    ]
    rate_limit_burst = [
        (101, 429, CRAWL_START + timedelta(seconds=3592 + step / 5), None)
        for step in range(70)
    ]
    rows = _with_duplicates(
        rng,
        successes
        + malformed
        + failures
        + rate_limit_burst
        + [(5, 500, datetime(2024, 3, 20), None)],
    )
    rng.shuffle(rows)
    return rows


def _random_pages(rng: Random) -> list[tuple]:
    def random_body() -> str | None:
        ids = rng.choices(
            [*DOCUMENT_IDS[:8], "0105", "x1", "-5", -5, 1.5, None, True], k=4
        )
        page = {
            "results": [*({"id": value} for value in ids), None, 7],
            "total_pages": rng.choice([1, 3, 4, 4]),
        }
        return rng.choice([json.dumps(page)] * 20 + MALFORMED_PAGES)

    rows = [
        (
            crawl_id,
            CRAWL_START.date() + timedelta(days=crawl_id % 3 - 1),
            page_no,
            rng.choice([200] * 9 + [500]),
            random_body(),
        )
        for crawl_id in range(20)
        for page_no in range(5)
        if rng.random() < 0.9
    ]
    return _with_duplicates(rng, rows)
