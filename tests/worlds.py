"""Small synthetic test datasets with name collisions, nulls, duplicates and malformed text."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import table
from touchline.operators.prepare import prepare_events, prepare_roster
from touchline.sources.schemas import (
    FEED_SCHEMAS,
    GAMES_SCHEMA,
    MATCH_EVENTS_SCHEMA,
    RATING_COLUMNS,
    ROSTER_SCHEMA,
)

GIVEN_NAMES = ["Ada", "Al", "Bo", "Bea", "Éli", "Cy", "𝔘na"]
SURNAMES = [
    "Lopo",
    "Lópo",
    "Diaz",
    "Ðoko",
    "Doko",
    "De Brun",
    "Ox-Bow",
    "Rafael",
    "Kano",
    "Kane",
]
TEAMS = [
    "Nordby",
    "FC Nordby",
    "Weston Utd",
    "Weston United",
    "Tottenham",
    "Barca",
    "",
    None,
]
START_TIME = datetime(2022, 12, 1)

_CSV_LINES_SCHEMA = pa.schema(
    {
        "line_id": "int64",
        "file_name": "string",
        "line_no": "int32",
        "line_text": "string",
    }
)
_UPDATE_SCHEMA = pa.schema(
    {"update_id": "int64", "changed_at": "timestamp[us]", "removed": "bool"}
)
SCHEMAS = {
    **{feed: to_arrow_schema(schema) for feed, schema in FEED_SCHEMAS.items()},
    **{f"{feed}_csv": _CSV_LINES_SCHEMA for feed in FEED_SCHEMAS},
    "roster_updates": pa.unify_schemas(
        [_UPDATE_SCHEMA, to_arrow_schema(ROSTER_SCHEMA)]
    ),
    "link_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "player": pa.string(),
            "id": pa.int64(),
            "is_match": pa.int32(),
        }
    ),
    "club_history": pa.schema(
        {"spell_id": "int64", "id": "int64", "club": "string"}
        | {"from_date": "date32", "to_date": "date32"}
    ),
    "lineups": pa.schema(
        {
            "lineup_id": "int64",
            "id_odsp": "string",
            "player": "string",
            "team": "string",
        }
        | {"minutes": "int32"}
    ),
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
}


def generate_edge_case_dataset(
    seed: int, num_players: int = 120, num_events: int = 4000
) -> dict[str, list[dict]]:
    """Generate rows for every table, enforcing only the constraints on keys and duplicates."""
    rng = random.Random(seed)
    roster = [_make_roster_row(rng, i - 3) for i in range(num_players)]
    player_teams = [
        _pick_player_and_team(rng, row)
        for row in roster
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    player_teams += [
        (name, team) for name in (None, "NA", "", " x", "rafael") for team in TEAMS[:3]
    ]
    games = _with_duplicates(rng, [_make_game_row(rng, i) for i in range(40)])
    events = [_make_event_row(rng, i, player_teams) for i in range(num_events)]
    corrections = [
        {
            **_make_event_row(rng, row["id_event"], player_teams),
            "received_at": row["received_at"] + timedelta(20),
        }
        for row in rng.sample(events, num_events // 20)
    ]
    updates = [
        {
            **_make_roster_row(rng, rng.randrange(num_players + 10)),
            "update_id": i,
            "changed_at": START_TIME + timedelta(rng.randrange(3)),
            "removed": rng.random() < 0.3,
        }
        for i in range(num_players // 2)
    ]
    dataset = {
        "roster": roster,
        "games": games,
        "match_events": _with_duplicates(rng, events + corrections),
        "roster_updates": _with_duplicates(rng, updates),
        "link_reviews": [
            {
                "review_id": i,
                "player": rng.choice(player_teams[:30])[0] or "nobody",
                "id": rng.randrange(-3, 25),
                "is_match": rng.choice([0, 1, 1, 2, None]),
            }
            for i in range(600)
        ],
        "documents": [
            {"doc_id": i, "text": text}
            for i, text in enumerate(
                [None, "", "Søren\nŁukáš 𝔘 ß ǽ", "plain", "é" * 5000]
            )
        ],
    }
    dataset |= {
        f"{feed}_csv": _to_csv_lines(rng, feed, dataset[feed]) for feed in FEED_SCHEMAS
    }
    lineups = [
        _make_lineup_row(rng, *indexed_event)
        for indexed_event in enumerate(rng.choices(events, k=num_events))
    ]
    spells = [_make_spell_row(rng, i, num_players) for i in range(2 * num_players)]
    return dataset | {"lineups": _with_duplicates(rng, lineups), "club_history": spells}


def write(dataset: dict[str, list[dict]], folder: Path) -> str:
    """Write a dataset as Parquet tables. Tables missing from the dataset are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(dataset.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def make_roster_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a prepared roster DataFrame from ``(id, name, club)`` tuples."""
    return prepare_roster(
        table(
            spark, ROSTER_SCHEMA, [dict(zip(ROSTER_SCHEMA.names, row)) for row in rows]
        )
    )


def make_events_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a prepared events DataFrame from ``(player, team[, game_id[, is_goal]])`` tuples."""
    columns = ("player", "event_team", "id_odsp", "is_goal")
    return prepare_events(
        table(spark, MATCH_EVENTS_SCHEMA, [dict(zip(columns, row)) for row in rows])
    )


def make_games_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a games DataFrame from ``(game_id, date)`` tuples."""
    return table(
        spark, GAMES_SCHEMA, [dict(zip(GAMES_SCHEMA.names, row)) for row in rows]
    )


def _make_roster_row(rng: random.Random, roster_id: int) -> dict:
    given_name = rng.choice(GIVEN_NAMES)
    surname = rng.choice(SURNAMES) + rng.choice(["", "", "s", "en", "ini", "ez"])
    name_variants = [f"{given_name} {surname}", f"{given_name[0]}. {surname}"] * 4
    name_variants += [
        surname,
        f"{surname} {given_name}",
        f"{given_name} {surname} Jr",
        rng.choice([None, "", " "]),
    ]
    null_rate = rng.choice([0, 0, 0, 0.1, 1])
    return {
        "id": roster_id,
        "name": rng.choice(name_variants),
        "club": rng.choice([*TEAMS, "Tottenham Hotspur", "Real Norte"]),
        "height": rng.choice(
            ["6'5", "6'5", "5'10", "5'2", "183cm", "6'5 ", "NA", None]
        ),
        "value": rng.choice(["€1.1M", "€440K", "€0", "1M", None]),
        "wage": rng.choice(["€8K", "€16K", "€500", "€0", None]),
        "position": rng.choice(["ST", "CB", "GK", "st", "", None]),
        "joined": rng.choice(["Jul 4, 2018", "Feb 30, 2019", "jul 4, 2018", None]),
        "weight": rng.choice(["165lbs", "74kg", "74.5kg", None]),
        **{
            name: None if rng.random() < null_rate else rng.randint(-5, 120)
            for name in RATING_COLUMNS
        },
    }


def _pick_player_and_team(
    rng: random.Random, roster_row: dict
) -> tuple[str, str | None]:
    name = (roster_row["name"] or "no name").lower()
    name = (
        name.replace(".", rng.choice(["da", "l", "o"]))
        .replace("ó", "o")
        .replace("é", "e")
    )
    name = rng.choice([name] * 8 + [name.title(), f"{name} ", name[:-1], f"zed {name}"])
    return name, rng.choice(
        [roster_row["club"]] * 3 + [rng.choice(TEAMS), f"{roster_row['club']} B"]
    )


def _make_game_row(rng: random.Random, index: int) -> dict:
    return {
        "id_odsp": f"{'gG'[index % 2]}{index // 2}",
        "date": rng.choice([date(2022, 12, day) for day in range(1, 9)] + [None]),
        "league": rng.choice(["L1", "L1", "L2", None]),
        "season": rng.choice([2019, 2021, 2022, 2022, None]),
        "home_team": rng.choice(TEAMS),
        "away_team": rng.choice(TEAMS),
        "home_goals": rng.choice([0, 1, 2, 5, -1, None]),
        "away_goals": rng.choice([0, 0, 1, 3]),
        "received_at": START_TIME + timedelta(rng.randrange(60)),
    }


def _make_event_row(
    rng: random.Random, event_id: int, player_teams: list[tuple]
) -> dict:
    player, team = rng.choice(player_teams)
    event_ts = START_TIME + timedelta(rng.randrange(60))
    return {
        "id_event": event_id,
        "id_odsp": rng.choice(
            [f"{rng.choice('gG')}{rng.randrange(21)}"] * 30 + ["", None]
        ),
        "event_ts": rng.choice([event_ts] * 20 + [None]),
        "event_type": rng.choice(["attempt", "attempt", "foul", "red_card", None]),
        "side": rng.choice([1, 2, 1, 2, 3, None]),
        "event_team": team,
        "player": player,
        "is_goal": rng.choice([0, 1] * 8 + [2, -1, None]),
        "shot_zone": rng.choice(["six_yard", "penalty_spot", None]),
        "commentary": rng.choice([None, "Shoots, scores"]),
        "received_at": event_ts + timedelta(hours=rng.choice([0, 0, 24, 25, 168, 169])),
    }


def _make_lineup_row(rng: random.Random, lineup_id: int, event: dict) -> dict:
    name = event["player"]
    return {
        "lineup_id": lineup_id,
        "id_odsp": event["id_odsp"],
        "player": name
        and rng.choice([name] * 8 + [name.upper(), name[1:], f"{name}ßß"]),
        "team": event["event_team"],
        "minutes": rng.choice([90] * 6 + [17, 0, -1, None]),
    }


def _make_spell_row(rng: random.Random, spell_id: int, num_players: int) -> dict:
    dates = [date(2022, 12, day) for day in range(1, 9)] + [None] * 4
    return {
        "spell_id": spell_id,
        "id": rng.randrange(num_players + 10),
        "club": rng.choice(TEAMS),
        "from_date": rng.choice(dates),
        "to_date": rng.choice(dates),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _to_csv_lines(rng: random.Random, feed: str, rows: list[dict]) -> list[dict]:
    columns = FEED_SCHEMAS[feed].names
    files = {
        name: [",".join(columns)] for name in ("a.csv", "b.csv", "header_only.csv")
    }
    for row in rows:
        fields = [row.get(name) for name in columns]
        if rng.random() < 0.05:
            fields[rng.randrange(len(fields))] = rng.choice(["NA", "71+2", None])
        fields = rng.choice(
            [fields] * 20 + [fields[:3], fields + ["surplus"], [], ["  "]]
        )
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow(fields)
        files[rng.choice(["a.csv", "b.csv"])] += [line.getvalue()] * rng.choice(
            [1] * 9 + [2]
        )
    numbered_lines = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    rng.shuffle(numbered_lines)
    return [
        dict(zip(_CSV_LINES_SCHEMA.names, (line_id, *line)))
        for line_id, line in enumerate(numbered_lines)
    ]
