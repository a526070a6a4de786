"""Value counts, top-N values and cardinality capping for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, desc, expr, posexplode

from propensa.columns import OTHER_CODE
from propensa.operators.ordering import top_n_per_group

TopValuesByField = Mapping[str, Sequence[int]]


def frequency_order() -> list[Column]:
    """Return the canonical sort order: row count descending, then value ascending, nulls last."""
    return [desc("row_count"), asc_nulls_last("value")]


def field_name(fields: Sequence[str]) -> Column:
    """Map ``pos`` to its field name. Grouping by position is cheaper than grouping by name."""
    return expr(f"array({', '.join(map(repr, fields))})[pos] AS field")


def value_counts(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` per ``field`` and ``value`` in one pass, including nulls."""
    counts = (
        df.select(*by, posexplode(array(*fields))).groupBy(*by, "pos", "col").count()
    )
    renamed = counts.withColumnsRenamed({"col": "value", "count": "row_count"})
    return renamed.select(*by, field_name(fields), "value", "row_count")


def top_values(counts: DataFrame, keep: int) -> DataFrame:
    """Return the ``keep`` most frequent non-null values of each field, with their ``rank``.

    Spark applies the limit per partition before the shuffle, so no task processes a whole field.
    """
    return top_n_per_group(
        counts.filter("value IS NOT NULL"), ["field"], frequency_order(), keep
    )


def fit_top_values(df: DataFrame, fields: Sequence[str], keep: int) -> TopValuesByField:
    """Collect the ``keep`` most frequent values of each field, in descending frequency order."""
    rows = sorted(
        top_values(value_counts(df, fields), keep).collect(), key=lambda row: row.rank
    )
    return {
        field: [row.value for row in rows if row.field == field] for field in fields
    }


def cap_field(field: str, vocabulary: Sequence[int], default: int) -> Column:
    """Return the field's value if it is in ``vocabulary``, else ``default`` (including for null)."""
    return expr(
        f"if({field} IN ({', '.join(map(str, vocabulary)) or 'NULL'}), {field}, {default})"
    )


def cap_fields(df: DataFrame, vocabularies: TopValuesByField) -> DataFrame:
    """Replace rare and null values in the given fields with the ``OTHER_CODE`` sentinel."""
    capped = {
        field: cap_field(field, values, OTHER_CODE)
        for field, values in vocabularies.items()
    }
    return df.withColumns(capped)
