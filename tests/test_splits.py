"""Tests that steps shuffling full event rows read their files in small input splits."""

import pyarrow.parquet as pq
import pytest

from propensa.columns import CLIENT_KEYS
from propensa.jobs.bucketing import store_by_client
from propensa.operators import skew
from propensa.operators.sequences import ClientPartitioner
from propensa.plans.encoding import field_dictionaries
from propensa.sources.extracts import Extracts
from tests.deliveries import event, flags, write_extracts
from tests.effort import measured

ROWS = 8000
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def delivery(tmp_path, monkeypatch):
    """Return an input directory whose transactions are in one file spanning eight splits."""
    tables = {
        "target_train": [flags(f"c{n}", "2022-11-30", 0, 1, 0, 0) for n in range(10)],
        "trx_train": [event(f"c{n % 10}", "2022-10-05") for n in range(ROWS)],
    }
    input_dir = write_extracts(tmp_path, tables)
    path = tmp_path / "trx_train.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=ROWS // 40)
    data_bytes = path.stat().st_size - pq.read_metadata(path).serialized_size
    monkeypatch.setattr(skew, "_MOST_SPLIT_BYTES", data_bytes // 8)
    return input_dir


@pytest.mark.parametrize(("chosen", "within"), [("1g", str(16 * 2**20)), ("1m", "1m")])
def test_small_splits_caps_and_restores_session_split_size(
    spark, set_conf, chosen, within
):
    set_conf({SPLIT_BYTES: chosen})
    with skew.small_splits(spark):
        assert spark.conf.get(SPLIT_BYTES) == within
    assert spark.conf.get(SPLIT_BYTES) == chosen


def test_client_partitioner_uses_small_splits(spark, delivery):
    extracts = Extracts(spark, delivery)
    partitioner = ClientPartitioner(extracts.transactions, 50)
    clients = skew.LookupTable(extracts.roster, CLIENT_KEYS)
    with measured(spark) as metrics:
        result_df = partitioner.gather(
            extracts.transactions, clients, lambda events: events
        )
    assert result_df.count() == ROWS
    assert metrics.task_rows_shuffled <= ROWS / 4
    assert spark.conf.get(SPLIT_BYTES, None) is None


def test_bucketing_uses_small_splits(spark, delivery, tmp_path):
    with measured(spark) as metrics:
        bucketed_dir = store_by_client(spark, delivery, tmp_path / "stored")
    assert Extracts(spark, bucketed_dir).transactions.count() == ROWS
    assert metrics.task_rows_shuffled <= ROWS / 4


def test_dictionary_fitting_uses_small_splits(spark, set_conf, delivery):
    set_conf({skew.BROADCAST_BYTES: 500})
    with measured(spark) as metrics:
        counts = {
            row.row_count for row in field_dictionaries(spark, delivery).collect()
        }
    assert counts == {ROWS}
    assert metrics.task_rows_shuffled <= ROWS / 4 < ROWS <= metrics.rows_shuffled
