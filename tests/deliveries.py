"""Builders for the raw tables used in tests. All clients and events are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from propensa.columns import CODE_FIELDS, POPULATIONS, TARGETS
from propensa.operators.skew import BROADCAST_BYTES, BUSY_ROWS
from propensa.settings import DEFAULTS, BoostingConfig, SequenceTrainingConfig
from propensa.sources.schemas import RAW_SCHEMAS

Tables = Mapping[str, Sequence[dict]]

TABLE_NAMES = [
    f"{kind}_{population}" for kind in RAW_SCHEMAS for population in POPULATIONS
]

# Force the large-scale code paths even on a tiny dataset.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: 0,
    BUSY_ROWS: 40,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Small models for integration tests, where model size is irrelevant.
FAST_SETTINGS = replace(
    DEFAULTS,
    dialog_model=BoostingConfig(trees=20, depth=2, rate=0.1),
    sequence_model=SequenceTrainingConfig(rounds=2, steps=3, summary_size=4),
    shallow_models=(BoostingConfig(trees=20, depth=2, rate=0.1),) * 4,
    deep_model=BoostingConfig(trees=20, depth=6, rate=0.1),
)


def write_table(path: Path, kind: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[kind])), path
    )


def write_extracts(output_dir: Path, tables: Tables, part: str = "") -> str:
    """Write all eight tables, empty if omitted. With ``part``, add that part file to each table."""
    for name in TABLE_NAMES:
        write_table(
            output_dir / f"{name}.parquet" / part,
            name.split("_")[0],
            tables.get(name, []),
        )
    return str(output_dir)


def flags(client_id: str, mon: str, *values: int | None) -> dict:
    return {
        "client_id": client_id,
        "mon": mon,
        **dict(zip(TARGETS, values, strict=True)),
    }


def event(client_id: str, event_time: str | datetime, **fields: object) -> dict:
    event_time = (
        datetime.fromisoformat(event_time)
        if isinstance(event_time, str)
        else event_time
    )
    return {"client_id": client_id, "event_time": event_time, **fields}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small dataset covering the edge cases that the raw tables allow.

    One client has a third of the events, and a tenth of the transactions duplicate one row.
    Timestamps cluster on month ends, window bounds, DST changes and the same month of two years.
    """
    rng = random.Random(seed)
    tables = {name: [] for name in TABLE_NAMES}
    clients = {p: [f"{n % 16:x}{p}{n}" for n in range(32)] for p in POPULATIONS}
    month_starts = [
        date(2022 + month // 12, month % 12 + 1, 1) for month in range(-2, 15)
    ]
    month_ends = [str(start - timedelta(days=1)) for start in month_starts]

    for population, client_ids in clients.items():
        for client_id in client_ids:
            for mon in month_ends[
                rng.choice([0, 4, 12, 13]) : rng.choice([5, 13, 14, 15, 16, 17])
            ]:
                row = flags(client_id, mon, *(int(rng.random() < 0.3) for _ in TARGETS))
                tables[f"target_{population}"] += [row] * rng.choice(
                    [0, 1, 1, 1, 1, 1, 3]
                )

        client_pool = [
            *client_ids[:28],
            *[client_ids[1]] * 16,
            clients["train"][2],
            clients["test"][3],
            "0unlisted",
        ]
        for kind, count in (("trx", 900), ("geo", 400), ("dial", 200)):
            rows = [
                event(
                    rng.choice(client_pool),
                    _random_timestamp(rng),
                    **_fields(kind, rng),
                )
                for _ in range(count)
            ]
            tables[f"{kind}_{population}"] = (
                rows + rows[: count // 20] + rows[:1] * (count // 10)
            )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.4:
        return datetime(2021, 10, 1) + timedelta(seconds=rng.uniform(0, 490 * 86400))
    days = "03-13 08-01 09-30 10-01 10-30 10-31 11-01 11-06 11-30 12-01 12-31".split()
    times = ["00:00", "00:00:00.000001", "01:30", "02:30", "23:59:59.999999"]
    return datetime.fromisoformat(f"2022-{rng.choice(days)} {rng.choice(times)}")


def _fields(kind: str, rng: random.Random) -> dict:
    if kind == "geo":
        geohash = rng.choice(
            [None, -5, 7, 2**62, 2**62 + 1, rng.randrange(400), rng.randrange(400)]
        )
        return {"geohash_4": geohash, "geohash_5": rng.choice([None, 1, 2])}
    if kind == "dial":
        random_vector = [rng.gauss(0, 1) for _ in range(5)]
        return {
            "embedding": rng.choice(
                [
                    [0.0] * 5,
                    [-0.0, 1.0, -1.0, 1e-40, 3e38],
                    random_vector,
                    random_vector,
                ]
            )
        }
    amount = rng.choice(
        [None, math.nan, 0.0, -0.0, -5.0, 100.0, *[rng.randrange(10**6) / 4] * 4]
    )
    codes = {
        field: rng.choice([None, -1, 0, rng.randrange(120)]) for field in CODE_FIELDS
    }
    return {
        "amount": amount,
        **codes,
        "event_type": rng.choice([None, 7, 16, 25, 54, 54, 56]),
    }
