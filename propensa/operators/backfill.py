"""Backfill of core features for every client and month, in time linear in the number of months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, date_add, expr, lead, posexplode, when

from propensa.columns import CLIENT_KEYS, SNAPSHOT_KEYS, TARGETS
from propensa.functions.calendar import (
    day_ceiling,
    days_since,
    month_end,
    next_month_end,
)
from propensa.functions.flags import any_flag, has_labels
from propensa.functions.numeric import null_if_zero, share


def monthly_backfill(
    flags: DataFrame, transactions: DataFrame, windows: Sequence[tuple[str, int]]
) -> DataFrame:
    """Build one snapshot per client and flag month, with trailing windows ending at the cutoff.

    To avoid duplicating transactions per cutoff, each contributes one delta in its event month and
    one in the month it expires from each window. Running sums of the deltas give monthly values.
    """
    expired_cols = [f"expired_{name}" for name, _ in windows]
    monthly_deltas = (
        _window_deltas(transactions, windows)
        .unionByName(flags.withColumnRenamed("mon", "cutoff"), allowMissingColumns=True)
        .groupBy(SNAPSHOT_KEYS)
        .agg(
            *[
                expr(f"sum({name}) AS {name}")
                for name in ["rows", "amounts", "total", *expired_cols]
            ],
            *[expr(f"max({name}) AS {name}") for name in ["last_time", *TARGETS]],
        )
    )

    client_window = Window.partitionBy(CLIENT_KEYS).orderBy("cutoff")
    running_count = F.sum("rows").over(client_window)
    has_next_month = lead("cutoff").over(client_window) == next_month_end("cutoff")
    features = {
        "hist_target_any_mean": avg(any_flag()).over(client_window),
        "trx_cnt": running_count,
        **{
            f"trx_cnt_{name}": null_if_zero(
                running_count - F.sum(f"expired_{name}").over(client_window)
            )
            for name, _ in windows
        },
        "trx_since_last": days_since(F.max("last_time").over(client_window)),
        "trx_amount_mean": share(
            F.sum("total").over(client_window), F.sum("amounts").over(client_window)
        ),
        **{
            flag: when(has_next_month, lead(flag).over(client_window))
            for flag in TARGETS
        },
    }
    snapshots = monthly_deltas.withColumns({"listed": has_labels(), **features})
    return snapshots.filter("listed").select(*SNAPSHOT_KEYS, *features)


def _window_deltas(
    transactions: DataFrame, windows: Sequence[tuple[str, int]]
) -> DataFrame:
    """Emit partial aggregates for their event month and for their expiry month in each window."""
    month_cols = {"arrives": month_end("event_time")} | {
        f"leaves_{name}": month_end(date_add(day_ceiling("event_time"), days + 1))
        for name, days in windows
    }
    partials = (
        transactions.withColumns(month_cols)
        .groupBy(*CLIENT_KEYS, *month_cols)
        .agg(
            expr("count(*) AS rows"),
            expr("count(amount) AS amounts"),
            expr("sum(amount) AS total"),
            expr("max(event_time) AS last_time"),
        )
    )
    return partials.select("*", posexplode(array(*month_cols))).selectExpr(
        *CLIENT_KEYS,
        "col AS cutoff",
        "last_time",
        *[f"if(pos = 0, {name}, 0) AS {name}" for name in ("rows", "amounts", "total")],
        *[
            f"if(pos = {position}, rows, 0) AS expired_{name}"
            for position, (name, _) in enumerate(windows, start=1)
        ],
    )
