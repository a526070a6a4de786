"""Features derived from a client's product flag history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, expr, isnotnull

from propensa.columns import CLIENT_KEYS, SNAPSHOT_KEYS, TARGETS
from propensa.functions.calendar import months_since
from propensa.functions.flags import any_flag
from propensa.operators.snapshots import expand_cutoffs

PAST_RATES = [f"hist_{flag}_mean" for flag in TARGETS]


def label_history(panel: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute 17 ``hist_`` features as of each cutoff: rates, total, recency and distinct products.

    Missing months are not imputed. Recency is null for a flag that was never set.
    """
    flags = [*TARGETS, "target_any"]
    agg_exprs = [
        *[f"avg({flag}) AS hist_{flag}_mean" for flag in flags],
        f"sum({' + '.join(TARGETS)}) AS hist_target_any_sum",
        *[
            f"{agg_func}(age) FILTER (WHERE {flag} = 1) AS hist_{flag}_since_{suffix}"
            for flag in flags
            for agg_func, suffix in (("min", "last"), ("max", "first"))
        ],
        f"{' + '.join(f'max({flag})' for flag in TARGETS)} AS hist_target_nunique",
    ]
    return (
        expand_cutoffs(panel, "mon", cutoffs)
        .withColumns({"target_any": any_flag(), "age": months_since("mon")})
        .groupBy(SNAPSHOT_KEYS)
        .agg(*map(expr, agg_exprs))
    )


def with_past_rates(panel: DataFrame) -> DataFrame:
    """Add each flag's mean over prior months. A client's first month has none and is dropped."""
    history_window = (
        Window.partitionBy(CLIENT_KEYS)
        .orderBy("mon")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rates = {
        rate: avg(flag).over(history_window) for rate, flag in zip(PAST_RATES, TARGETS)
    }
    return panel.withColumns(rates).filter(isnotnull(PAST_RATES[0]))
