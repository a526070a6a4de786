"""Tests for ordered target encoding against a pure-Python reference, using synthetic rows."""

import random

import pytest

from propensa.operators.target_encoding import TargetEncoder, TargetEncoding
from propensa.sources.tables import create_literal_df
from tests.deliveries import LARGE_SCALE_CONF

ENCODING = TargetEncoding("cell", [1, 2, 3], -1, {"rate": "label"}, prior=0.25)
SCHEMA = "id int, cell long, label int"
RNG = random.Random(1)
ROWS = [(n, RNG.choice([1, 1, 1, 1, 2, 9, None]), RNG.randrange(2)) for n in range(600)]


def plain(cell, train_rows):
    def to_category(value):
        return value if value in ENCODING.categories else -1

    labels = [
        label
        for _, train_cell, label in train_rows
        if to_category(train_cell) == to_category(cell)
    ]
    return str(to_category(cell)), len(labels), (sum(labels) + 0.25) / (len(labels) + 1)


def collect_encoded_rows(encoded_df):
    return [
        tuple(row)
        for row in encoded_df.orderBy("id")["cell", "peer_count", "rate"].collect()
    ]


def run_ordered_encoding(spark, rows):
    return collect_encoded_rows(
        ENCODING.encode_in_order(create_literal_df(spark, rows, SCHEMA), ["id"])
    )


def test_ordered_encoding_uses_only_labels_of_preceding_rows(spark, set_conf):
    set_conf(LARGE_SCALE_CONF)
    result = run_ordered_encoding(spark, ROWS[::-1])
    assert result == [plain(cell, ROWS[:row_id]) for row_id, cell, _ in ROWS]
    flipped_rows = [
        (row_id, cell, label ^ (row_id >= 300)) for row_id, cell, label in ROWS
    ]
    flipped_result = run_ordered_encoding(spark, flipped_rows)
    assert flipped_result[:301] == result[:301] and flipped_result != result


@pytest.mark.parametrize("count", [0, len(ROWS)])
def test_saved_encoder_encodes_rows_without_labels(spark, tmp_path, count):
    ENCODING.fit(create_literal_df(spark, ROWS[:count], SCHEMA)).save(
        f"{tmp_path}/encoder"
    )
    cells = [1, 2, 3, 77, None]
    df = create_literal_df(spark, enumerate(cells), "id int, cell long")
    encoded_df = TargetEncoder.load(spark, f"{tmp_path}/encoder").encode(df)
    assert collect_encoded_rows(encoded_df) == [
        plain(cell, ROWS[:count]) for cell in cells
    ]
