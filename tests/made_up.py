"""Small synthetic test tables that deliberately include ties, hot keys and malformed data."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchform.sources.tables import FEED_SCHEMAS
from matchform.vocabulary import (
    FORM_FEATURES,
    OUTCOMES,
    PROBABILITY_COLUMNS,
    SHOT_COLUMNS,
)

SCHEMAS = {
    **FEED_SCHEMAS,
    "shot_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "fixture_notices": (
        "notice_id bigint, match_id bigint, announced_at timestamp_ntz, date timestamp_ntz, "
        "home_team string, away_team string, competition string"
    ),
    "fixture_forecasts": (
        "forecast_id bigint, match_id bigint, scored_at timestamp_ntz, "
        "prob_away double, prob_draw double, prob_home double"
    ),
    "processed_matches": (
        "match_id bigint, date timestamp_ntz, home_team string, away_team string, "
        + "".join(f"{name} double, " for name in FORM_FEATURES)
        + "outcome string, rest_days_diff double, day_code int, hour int, "
        + "competition string, season string, televised boolean"
    ),
}
TEAMS = ["Guests"] * 6 + [
    "Alby",
    "alby ",
    "Bré",
    "Bré",
    'Cove, "Old"',
    "Дом",
    "Ａ",
    "\U0001d400",
    " a\\b",
]

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "boolean": "bool",
    "timestamp_ntz": "timestamp[us]",
}
# 02:30 on this date does not exist in New York because of the daylight saving time transition.
_DST_TRANSITION = datetime(2024, 3, 10, 2, 30)


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the schema of `table_name`, filling missing columns with null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [
            (name, pa.type_for_alias(_ARROW_TYPES.get(dtype, dtype)))
            for name, dtype in columns
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to a Parquet file in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_shot(match_id, day, home_team, away_team, **overrides) -> dict:
    """Build a shot record dated `day` days after 2024-01-01, defaulting to a home goal in a 1-0 win."""
    kickoff = None if day is None else datetime(2024, 1, 1, 15) + timedelta(days=day)
    defaults = {
        "shot_id": 1,
        "home_goals": 1,
        "away_goals": 0,
        "h_a": "h",
        "result": "Goal",
        "xg": 0.5,
    }
    match_fields = {
        "match_id": match_id,
        "date": kickoff,
        "home_team": home_team,
        "away_team": away_team,
    }
    return {
        **defaults,
        **match_fields,
        "received_at": datetime(2024, 12, 1),
        **overrides,
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    shots = _shots(rng)
    matches = _make_processed_matches(rng)
    tables = {
        "shot_log": shots,
        "shot_csv_lines": _make_csv_lines(rng, shots),
        "fixture_notices": _make_notices(rng),
        "processed_matches": matches,
        "match_forecasts": _make_forecasts(rng, matches),
        "odds_quotes": _make_quotes(rng, matches),
    }
    tables["fixture_notices"] += [
        row
        | {
            "notice_id": -1 - index,
            "date": datetime(2025, 4, 1),
            "competition": rng.choice(["League", None]),
        }
        for index, row in enumerate(_make_notices(rng)[:60])
    ]
    return tables | {"fixture_forecasts": _make_forecasts(rng, matches)}


def _random_kickoff(rng: random.Random) -> datetime:
    days = rng.choice([-470, -100, -70, -37, -30, -14, -7, -1, 0, 1, 7])
    return _DST_TRANSITION + timedelta(days=days, minutes=rng.choice([0, 0, 15]))


def _inject_edge_cases(rng: random.Random, row: dict, **edge_cases: list) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.07
    }


def _shots(rng: random.Random) -> list[dict]:
    rows = []
    for match_id in range(150):
        match_fields = {
            "match_id": match_id,
            "date": _random_kickoff(rng),
            "home_team": rng.choice(TEAMS),
            "away_team": rng.choice(TEAMS),
            "home_goals": rng.randrange(4),
            "away_goals": rng.randrange(3),
            "competition": rng.choice(["League", "League", "Cup", "all"]),
            "season": rng.choice(["2023/24", "2023/24", "unknown", ""]),
        }
        match_fields = (
            _inject_edge_cases(rng, match_fields, **dict.fromkeys(match_fields, [None]))
            if match_id
            else match_fields
        )
        for _ in range(rng.randrange(1, 9) if match_id else 300):
            row = match_fields | {
                "shot_id": rng.choice([0, len(rows), rng.randrange(500)]),
                "h_a": rng.choice("ha"),
                "result": rng.choice(
                    ["Goal", "SavedShot", "ShotOnPost", "Blocked", "Missed"]
                ),
                "xg": rng.randrange(1, 80) / 100,
                "player_id": rng.choice([None, 1, 1, rng.randrange(40)]),
                "received_at": (match_fields["date"] or _DST_TRANSITION)
                + timedelta(days=rng.choice([0, 0, 0, 7, 30, 99])),
            }
            edge_cases = {
                "date": [None, _random_kickoff(rng)],
                "home_team": [None, *TEAMS],
                "away_team": [None],
                "home_goals": [None, 10, 9],
                "h_a": [None, "H", " h", "n"],
                "result": [None, "", "goal", "Goal "],
                "xg": [None, math.nan, 0.0, 1.0, 2.5, -0.25],
            }
            rows += [_inject_edge_cases(rng, row, **edge_cases)] * rng.choice(
                [1, 1, 1, 2]
            )
    rng.shuffle(rows)
    return rows


def _make_csv_lines(rng: random.Random, shots: list[dict]) -> list[dict]:
    malformed_lines = [
        "",
        " ",
        "7",
        '7,"cut off',
        ",,,,,,,,,,,,,,",
        "two,two,two",
        "1.5,2024-02-30 12:00:00",
        "NA,None",
    ]
    layouts = [
        SHOT_COLUMNS,
        ["note", *SHOT_COLUMNS[::-1], "result"],
        SHOT_COLUMNS[2:-1],
        SHOT_COLUMNS,
    ]
    rows = []
    for file_id, (columns, file_shots) in enumerate(
        zip(layouts, [shots[:700], shots[700:], shots[:5], []])
    ):
        buffer = io.StringIO()
        records = [
            [(row | {"note": '"a", b ' * 3}).get(name) for name in columns]
            for row in file_shots
        ]
        csv.writer(buffer, lineterminator="\n").writerows(
            [[name.replace("xg", "xG") for name in columns], *records]
        )
        header, *lines = buffer.getvalue().splitlines()
        lines += [header, header, *malformed_lines] if file_shots else []
        rng.shuffle(lines)
        rows += [
            {"file_id": file_id, "line_no": n, "line_text": line}
            for n, line in enumerate([header, *lines], 5)
        ]
    rng.shuffle(rows)
    return rows


def _make_notices(rng: random.Random) -> list[dict]:
    rows = [
        {
            "notice_id": notice_id,
            "match_id": rng.choice(
                [140, rng.randrange(100, 220), rng.randrange(100, 220)]
            ),
            "announced_at": _random_kickoff(rng),
            "date": _random_kickoff(rng),
            "home_team": rng.choice(TEAMS),
            "away_team": rng.choice(TEAMS),
        }
        for notice_id in range(200)
    ]
    return [
        _inject_edge_cases(
            rng, row, date=[None], home_team=[None, "Newcomers"], away_team=[None]
        )
        for row in rows
    ]


def _make_processed_matches(rng: random.Random) -> list[dict]:
    rows = [
        {
            "match_id": match_id,
            "date": _random_kickoff(rng)
            + timedelta(days=rng.choice([0, 0, 364]), microseconds=match_id % 2),
            "home_team": rng.choice(TEAMS),
            "away_team": rng.choice([*TEAMS, "two\nlines", "NA", ""]),
            **{name: rng.randrange(30) / 10 for name in FORM_FEATURES},
            "away_venue_points": 0.1,
            "outcome": rng.choice(OUTCOMES),
            "rest_days_diff": rng.choice([-400.0, -7.5, -0.5, 0.0, 3.0, 7.0, 8.0]),
            "day_code": rng.randrange(7),
            "hour": None,
            "competition": rng.choice(["League", "League", "Cup", None]),
            "season": rng.choice(["2023/24", "unknown", None]),
            "televised": rng.choice([True, False, None]),
        }
        for match_id in range(400)
    ]
    missing_values = dict.fromkeys(
        ["home_roll_points", "away_roll_points", "rest_days_diff"], [None, math.nan]
    )
    return [
        _inject_edge_cases(
            rng,
            row,
            outcome=[None, "void", "Home", "Ａ", "\U0001d400"],
            **missing_values,
        )
        for row in rows
    ]


def _sample_match_and_time(
    rng: random.Random, matches: list[dict]
) -> tuple[int, datetime]:
    match = rng.choice(
        [matches[0], rng.choice(matches[:150]), rng.choice(matches[:150])]
    )
    return match["match_id"], match["date"] + timedelta(
        hours=rng.choice([-200, -12, -7, -6, -1, 0, 1])
    )


def _make_forecasts(rng: random.Random, matches: list[dict]) -> list[dict]:
    rows = []
    for forecast_id in range(900):
        match_id, scored_at = _sample_match_and_time(rng, matches)
        model = rng.choice(["it's ${new}", "it's ${new}", "Old", "old", "flat"])
        away, draw = rng.randrange(60), rng.randrange(40)
        probs = rng.choice(
            [(away / 100, draw / 100, (100 - away - draw) / 100)] * 6
            + [(0, 0, 1), (0.4, 0.4, 0.2)]
        )
        row = {
            "forecast_id": forecast_id,
            "model_name": model,
            "match_id": match_id,
            "scored_at": scored_at,
        }
        row |= dict(
            zip(PROBABILITY_COLUMNS, (0.3, 0.35, 0.35) if model == "flat" else probs)
        )
        rows.append(
            _inject_edge_cases(
                rng, row, match_id=[-1], prob_draw=[None, math.nan, 35.0, -0.1]
            )
        )
    return [
        *rows,
        rows[0] | {"forecast_id": -1, "model_name": "once", "prob_draw": 0.1},
    ]


def _make_quotes(rng: random.Random, matches: list[dict]) -> list[dict]:
    rows = []
    for quote_id in range(600):
        match_id, quoted_at = _sample_match_and_time(rng, matches)
        row = {
            "quote_id": quote_id,
            "match_id": match_id,
            "bookmaker": rng.choice("abB"),
            "quoted_at": quoted_at,
        }
        row |= {
            f"odds_{label}": rng.choice([1.05, 1.5, 2.1, 3.0, 3.5])
            for label in OUTCOMES
        }
        edge_cases = {
            "match_id": [-1],
            "odds_draw": [None, math.nan, math.inf, 0.0, 1.0],
        }
        rows += [_inject_edge_cases(rng, row, **edge_cases)] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows
