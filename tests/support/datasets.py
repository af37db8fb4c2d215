"""Helpers for building synthetic test datasets."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pageweave.sources.dataset import SCHEMAS

MIN_ID, MAX_ID = -(2**63), 2**63 - 1
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}

# Synthetic link lines that are deliberately malformed.
MALFORMED_LINKS = [
    None,
    "",
    "  ",
    " 1: 2",
    "1:  2",
    "1:\t2",
    "1: 2\t",
    "1: x",
    "1: 2.0",
    ": 3",
    "1: 2 3: 4",
    "1: ٣",
    f"1: {MAX_ID + 1}",
    f"{MIN_ID - 1}: 1",
]


def at(minutes=0, micros=0):
    """Return the timestamp at the given offset from Monday, 1 January 2024, 00:00 UTC."""
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    return start + timedelta(minutes=minutes, microseconds=micros)


def make_arrow_table(schema, rows):
    """Build an Arrow table from a schema such as "page bigint, word string" and row tuples."""
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[type_name])
            for index, (name, type_name) in enumerate(fields)
        }
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from a schema and a list of tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_lines_df(spark, lines):
    """Create a DataFrame with a single `line` column."""
    return make_df(spark, "line string", [(line,) for line in lines])


def write_table(path, table_name, rows):
    """Write rows to one Parquet file using the named input table's schema, and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)
    return str(path)


def write_dataset(folder, **tables):
    """Write a dataset folder. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_rows(folder, table_name):
    """Read a table from a dataset folder as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def write_lines(path, lines):
    """Write a UTF-8 text file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text_files(folder):
    """Return the contents of an output folder's part files, sorted by file name."""
    return [
        path.read_text(encoding="utf-8") for path in sorted(Path(folder).glob("part-*"))
    ]


def _add_duplicates(rng, rows):
    """Duplicate a sample of rows, then add skew by repeating one row to a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_page_id(rng):
    if rng.random() < 0.35:
        return 7
    return rng.choice(
        [rng.randrange(40), rng.randrange(900), rng.choice([-1, MIN_ID, MAX_ID, 3])]
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _random_link_line(rng, source):
    targets = "".join(
        f" {_random_page_id(rng)}" for _ in range(rng.choice([0, 1, 2, 3, 6]))
    )
    return f"{source}{rng.choice([':', ':', '', '::'])}{targets}{rng.choice(['', '', '  '])}"


def _generate_titles(rng):
    words = [
        "Red",
        "fox",
        "THE",
        "of",
        "Éclair",
        '"quoted',
        "NULL",
        "ｚ",
        "🌼",
        "a\\b",
        "x\xa0y",
    ]
    words += [f"w{number}" for number in range(25)]
    edge_cases = [
        None,
        "",
        "...",
        "_lead",
        "trail__",
        " ".join(f"w{n}" for n in range(400)),
    ]

    def random_title(site):
        title_words = [
            rng.choice(["hot", f"{site}", *rng.sample(words, 2)]) for _ in range(4)
        ]
        return rng.choice(["_", " ", "_(", "\t", "#^"]).join(
            title_words[: rng.randint(1, 4)]
        )

    rows = []
    for page in [*range(600), MIN_ID, MAX_ID]:
        site = rng.choice(["big", "big", "small", "Small", "", None])
        created = rng.randrange(-1, 60) * 360
        delay = rng.choice([0, 5, -30, 1440, 1441])
        line = (
            edge_cases.pop() if page % 50 == 49 and edge_cases else random_title(site)
        )
        rows.append(
            (page, site, line, _maybe_null(rng, at(created)), at(created + delay))
        )
    return _add_duplicates(rng, rows)


def _generate_links(rng):
    lines = [_random_link_line(rng, rng.choice([page, page, 3])) for page in range(850)]
    lines += [
        "+8: 007 -1",
        "1:2 3",
        "1000: 1000",
        "1001:",
        f"{MIN_ID}: {MAX_ID}",
        *MALFORMED_LINKS,
    ]
    lines += rng.sample(lines, 30)
    ids = rng.sample(range(10 * len(lines)), len(lines))
    return [
        (line_id, _maybe_null(rng, "big"), line) for line_id, line in zip(ids, lines)
    ]


def _generate_count_lines(rng):
    edge_cases = [
        None,
        "",
        "\t5",
        "no tab",
        "a\t",
        "a\t1\t2",
        "a\t1.5",
        '"q\t+007',
        "007\t3",
        "HOT\t-9",
    ]
    edge_cases += [f"big\t{2**40}", f"over\t{MAX_ID + 1}"]
    keys = ["hot", "fox", *range(-2, 14)]
    return [
        (run, kind, line)
        for run, kind in [(1, "word"), (2, "word"), (2, "page"), (2**40, "page")]
        for line in edge_cases
        + [f"{rng.choice(keys)}\t{rng.randint(-1, 2)}" for _ in range(40)]
    ]


def _generate_recrawls(rng):
    lines = [
        _random_link_line(
            rng, rng.choice([3, rng.randrange(950), _random_page_id(rng)])
        )
        for _ in range(200)
    ]
    lines += MALFORMED_LINKS
    ids = rng.sample(range(1000), len(lines))
    timestamps = [_maybe_null(rng, at(rng.randrange(4))) for _ in lines]
    return _add_duplicates(rng, [(*row, at(9)) for row in zip(ids, lines, timestamps)])


def _generate_edits(rng):
    rows = []
    for edit_id in rng.sample(range(10_000), 1200):
        src, dst = (
            (3, 7) if rng.random() < 0.35 else (rng.randrange(12), _random_page_id(rng))
        )
        kind = rng.choice(["add"] * 12 + ["remove"] * 6 + ["ADD", "touch", None])
        day = rng.choice([-1, 0, 0, 1, 6, 7, 22])
        event_time = at(day * 1440 + 30 * rng.randrange(48), rng.choice([0, 0, 1]))
        rows.append(
            (
                edit_id,
                _maybe_null(rng, src),
                _maybe_null(rng, dst),
                kind,
                _maybe_null(rng, event_time),
                at(),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_requests(rng):
    lines = [
        "hot",
        "HOT hot",
        "fox_hot",
        "the hot of red",
        "w398 w399 the",
        "w5 w3",
        "a b a",
        "the",
    ]
    lines += [
        "hto fxo",
        "eclair 🌻",
        "é",
        "qq",
        "zzzzzz",
        "xnternationalisation",
        "",
        "...",
        None,
    ]
    kinds = ["words", "phrase", "phrase", "PHRASE", None]
    requests = [(kind, line) for line in lines for kind in kinds]
    return _add_duplicates(
        rng, [(MAX_ID - number, *row) for number, row in enumerate(requests)]
    )


def make_edge_case_tables():
    """Generate tables with nulls, duplicates, ties, boundary ids and hot keys (a third of rows)."""
    rng = random.Random(1)
    league = [
        "7",
        "007",
        "+3",
        "1",
        "2",
        "5",
        "850",
        "849",
        "848",
        "1001",
        str(MAX_ID),
        "424242",
    ]
    league += ["9 ", "# note", "1.0", "", None, str(MAX_ID + 1)]
    rosters = (
        [(1, str(page)) for page in range(850)]
        + [(2, line) for line in league]
        + [(3, None)]
    )
    rosters += [
        (league_id, str(_random_page_id(rng)))
        for league_id in range(4, 400)
        for _ in range(3)
    ]
    return {
        "title_lines": _generate_titles(rng),
        "link_lines": _generate_links(rng),
        "stop_words": [
            ("the",),
            ("the",),
            ("of",),
            ("FOX",),
            ("red ",),
            ("",),
            (None,),
        ],
        "delimiter_sets": [("none", ""), ("regex", "^]\\-[&&#"), ("wide", "_ \xa0🌼R")],
        "league_lines": [(line,) for line in league],
        "league_rosters": rosters,
        "count_lines": _generate_count_lines(rng),
        "recrawl_lines": _generate_recrawls(rng),
        "link_edits": _generate_edits(rng),
        "page_topics": [
            (rng.randrange(700), rng.choice(["a", "b", None])) for _ in range(500)
        ],
        "search_requests": _generate_requests(rng),
    }
