"""Tests for rank correlations computed by merging per-batch moments."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from propensa.operators.correlation import rank_correlations
from propensa.sources.tables import create_literal_df
from tests.compare import get_physical_plan


def test_batched_correlations_match_pandas_without_exploding_pairs(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.integers(0, 9, (200, 5)) + rng.integers(0, 5, (200, 1)))
    pdf = pdf.mask(rng.random(pdf.shape) < [0, 0.3, 0.6, 0.95, 0])
    # Where column 2 is non-null, column 4 is constant (it varies elsewhere) and column 5 is null.
    pdf[4] = pdf[4].where(pdf[2].isna(), 3)
    pdf[5] = pdf[0].where(pdf[2].isna())
    rows = [
        (row, pos, float(value)) for (row, pos), value in pdf.stack().dropna().items()
    ]

    result_df = rank_correlations(
        create_literal_df(spark, rows, "row long, pos int, value double")
    )
    assert "Generate" not in get_physical_plan(result_df)
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    ranks = pdf.rank()
    for pair in combinations(pdf.columns, 2):
        pair_ranks = ranks[list(pair)].dropna()
        expected = (
            pytest.approx(pair_ranks.corr().iat[0, 1])
            if pair_ranks.nunique().min() > 1
            else None
        )
        assert actual.get(pair) == (
            (len(pair_ranks), expected) if len(pair_ranks) else None
        )
