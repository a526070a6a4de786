"""Helpers for comparing Spark results with DuckDB query results and with each other."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from propensa.columns import POPULATIONS, TARGETS
from propensa.sources.schemas import RAW_SCHEMAS


def run_duckdb_sql(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``input_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in (
            f"{kind}_{population}" for kind in RAW_SCHEMAS for population in POPULATIONS
        ):
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows in any order, with a float tolerance for summation order."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def pairwise_auc(labels: ArrayLike, scores: ArrayLike) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def mean_auc(pdf: pd.DataFrame, score_columns: Sequence[str]) -> float:
    """Return the AUC of each score column against its target flag, averaged over products."""
    return np.mean(
        [
            pairwise_auc(pdf[flag], pdf[name])
            for flag, name in zip(TARGETS, score_columns)
        ]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``DataFrame.explain``."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (name, f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype))
        for name, dtype in zip(table.schema.names, table.schema.types)
    ]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    keys = {field.name: table[field.name] for field in sort_fields}
    if "embedding" in table.column_names:
        keys["embedding"] = pc.binary_join(
            table["embedding"].cast(pa.list_(pa.string())), ","
        )
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
