"""Data quality profiles and source coverage for the raw extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from propensa.columns import CLIENT_KEYS
from propensa.functions.numeric import share
from propensa.operators.geo import filter_located_pings
from propensa.operators.snapshots import as_of, expand_cutoffs
from propensa.sources.extracts import Extracts
from propensa.sources.schemas import RAW_SCHEMAS
from propensa.sources.tables import create_literal_df


def table_profiles(extracts: Extracts) -> DataFrame:
    """Profile each raw table.

    Reports its size, date range, duplicate rows, rows with missing values, and rows whose client
    is unknown or listed in another population.
    """
    client_stats = reduce(
        DataFrame.unionByName,
        [_client_profiles(extracts, kind) for kind in RAW_SCHEMAS],
    )
    client_populations = (
        extracts.raw("target")
        .groupBy("client_id")
        .agg(expr("collect_set(population) AS listed_in"))
    )
    in_other_population = "array_size(array_remove(listed_in, population)) > 0"
    profiles = (
        client_stats.join(client_populations, "client_id", "left")
        .groupBy("table_name")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("count(client_id) AS client_count"),
            expr("sum(repeated) AS repeated_rows"),
            expr("sum(incomplete) AS incomplete_rows"),
            expr("sum(rows) FILTER (WHERE listed_in IS NULL) AS unknown_rows"),
            expr(f"sum(rows) FILTER (WHERE {in_other_population}) AS misfiled_rows"),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
        )
    )
    names = [
        (f"{kind}_{population}",)
        for kind in RAW_SCHEMAS
        for population in extracts.populations
    ]
    tables = create_literal_df(extracts.spark, names, "table_name string")
    return tables.join(profiles, "table_name", "left").fillna(0)


def _client_profiles(extracts: Extracts, kind: str) -> DataFrame:
    columns = RAW_SCHEMAS[kind].names
    missing_checks = [f"{name} IS NULL" for name in columns] + ["isnan(amount)"] * (
        "amount" in columns
    )
    date_expr = "try_cast(mon AS date)" if "mon" in columns else "to_date(event_time)"
    return (
        extracts.raw(kind)
        .groupBy("population", *columns)
        .agg(expr("count(*) AS copies"))
        .groupBy(CLIENT_KEYS)
        .agg(
            expr(f"concat('{kind}_', population) AS table_name"),
            expr("sum(copies) AS rows"),
            expr("sum(copies - 1) AS repeated"),
            expr(
                f"sum(copies) FILTER (WHERE {' OR '.join(missing_checks)}) AS incomplete"
            ),
            expr(f"min({date_expr}) AS first_day"),
            expr(f"max({date_expr}) AS last_day"),
        )
    )


def coverage_by_source(extracts: Extracts, cutoffs: Sequence[date]) -> DataFrame:
    """Count the clients with each combination of event sources, per population and cutoff."""
    sources = {
        "trx": (extracts.transactions, CLIENT_KEYS),
        "geo": (filter_located_pings(extracts.pings), CLIENT_KEYS),
        "dial": (extracts.dialogs, ["client_id"]),
    }
    clients = extracts.flags.groupBy(CLIENT_KEYS).agg(expr("min(mon) AS first_mon"))
    for name, (events, keys) in sources.items():
        first_day = expr(f"to_date(min(event_time)) AS first_{name}")
        first_days = as_of(events, cutoffs[-1]).groupBy(keys).agg(first_day)
        clients = clients.join(first_days, keys, "left")

    source_flags = [
        expr(f"(first_{name} <= cutoff) IS TRUE AS has_{name}") for name in sources
    ]
    total_clients = F.sum("client_count").over(
        Window.partitionBy("population", "cutoff")
    )
    return (
        expand_cutoffs(clients, "first_mon", cutoffs)
        .groupBy("population", "cutoff", *source_flags)
        .agg(expr("count(*) AS client_count"))
        .withColumn("share", share("client_count", total_clients))
    )
