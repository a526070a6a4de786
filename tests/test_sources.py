"""Tests for input validation and for idempotent, crash-safe writes."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from propensa.plans.loading import load_dialogs, load_label_panel, load_transactions
from propensa.sources.extracts import Extracts
from propensa.sources.files import fingerprint_files
from propensa.sources.schemas import InvalidInputError
from propensa.sources.tables import create_literal_df
from propensa.sources.versioned import KeyedTable
from propensa.sources.workspace import resolve_output_dir, get_checkpoint_dir
from tests.compare import assert_same_rows
from tests.deliveries import event, flags, write_extracts
from tests.effort import measured

VALID_TARGET_ROW = flags("0a", "2022-10-31", 0, 1, 0, 0)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda table: table.drop_columns("geohash_5"), "geohash_5 is missing"),
        (
            lambda table: table.set_column(2, "geohash_4", pa.array([], pa.string())),
            "is string",
        ),
    ],
)
def test_rejects_schema_mismatch(spark, tmp_path, change, complaint):
    write_extracts(tmp_path, {})
    path = tmp_path / "geo_test.parquet"
    pq.write_table(change(pq.read_table(path)), path)
    with pytest.raises(InvalidInputError, match=complaint):
        Extracts(spark, tmp_path).raw("geo")


@pytest.mark.parametrize(
    ("train", "test", "complaint"),
    [
        ([VALID_TARGET_ROW | {"mon": "2022-10-30"}], [], "last day of a month"),
        ([VALID_TARGET_ROW | {"mon": "2022-9-30"}], [], "last day of a month"),
        ([VALID_TARGET_ROW | {"mon": "October"}], [], "last day of a month"),
        ([VALID_TARGET_ROW | {"target_1": 2**31 - 1}], [], "other than 0 or 1"),
        ([], [VALID_TARGET_ROW | {"target_4": None}], "other than 0 or 1"),
        (
            [VALID_TARGET_ROW, VALID_TARGET_ROW | {"target_3": 1}],
            [],
            "conflicting rows",
        ),
        (
            [VALID_TARGET_ROW],
            [VALID_TARGET_ROW | {"mon": "2022-11-30"}],
            r"both populations \(client 0a\)",
        ),
        ([VALID_TARGET_ROW | {"client_id": None}], [], "without client_id"),
    ],
)
def test_rejects_invalid_target_rows(spark, tmp_path, train, test, complaint):
    input_dir = write_extracts(tmp_path, {"target_train": train, "target_test": test})
    with pytest.raises(InvalidInputError, match=complaint):
        load_label_panel(spark, input_dir)


def test_rejects_inconsistent_embedding_lengths(spark, tmp_path):
    tables = {
        "dial_train": [event("0a", "2022-10-01", embedding=[1.0, 2.0])],
        "dial_test": [event("1b", "2022-10-01", embedding=[1.0])],
    }
    with pytest.raises(InvalidInputError, match="from 1 to 2"):
        load_dialogs(spark, write_extracts(tmp_path, tables))


def test_rerun_overwrites_only_its_own_table(spark, awkward_dir, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    first_run = load_transactions(spark, awkward_dir, tmp_path).toArrow()
    assert_same_rows(load_transactions(spark, awkward_dir, tmp_path), first_run)
    assert unrelated_file.read_text() == "keep me"


def test_unmanaged_directory_is_not_overwritten(spark, awkward_dir, tmp_path):
    unmanaged_file = tmp_path / "transactions" / "ledger.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        load_transactions(spark, awkward_dir, tmp_path)
    assert unmanaged_file.read_text() == "keep me"


def test_keyed_table_upserts_survive_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2)
    expected = {}
    batches = [
        {1: "a", 2: "b"},
        {2: "c"},
        {},
        {3: "d", 1: None},
        {3: "e"},
        {4: "f"},
        {2: "g"},
    ]
    for version, changes in enumerate(batches):
        for _ in range(2 if version % 3 == 0 else 1):
            table.append(
                create_literal_df(spark, changes.items(), "key int, value string"),
                version,
            )
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {"version=6"}
    assert dict(table.read(before=2).collect()) == {1: "a", 2: "c"}


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.append(spark.range(2), 0)
    for attempt_dir in ("version=0/attempt=1", "version=1/attempt=0"):
        spark.range(5).write.parquet(str(tmp_path / attempt_dir))
    assert table.read().count() == 2


def test_same_size_rewrite_in_subdirectory_changes_fingerprint(spark, tmp_path):
    part_file = tmp_path / "month=1" / "part.parquet"
    part_file.parent.mkdir()
    fingerprints = []
    for content, file_mtime in (("old", 10**9), ("old", 10**9), ("new", 10**9 + 1)):
        part_file.write_text(content)
        for path, mtime in (
            (part_file, file_mtime),
            (part_file.parent, 10**9),
            (tmp_path, 10**9),
        ):
            os.utime(path, (mtime, mtime))
        fingerprints.append(fingerprint_files(spark, [str(tmp_path)]))
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_month_filter_prunes_partitions(spark, set_conf, tiny_dir, tmp_path):
    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    load_transactions(spark, tiny_dir, tmp_path)
    stored_df = spark.read.parquet(str(tmp_path / "transactions"))
    with measured(spark) as metrics:
        assert stored_df.filter("event_month = '2022-05-31'").collect()
    may_files = list(tmp_path.glob("transactions/event_month=2022-05-31/*.parquet"))
    assert (
        metrics.files_opened("transactions")
        == len(may_files)
        < len(stored_df.inputFiles()) / 10
    )


def test_each_run_gets_unique_output_dir_under_checkpoint_dir(spark):
    first = resolve_output_dir(spark)
    second = resolve_output_dir(spark)
    assert first != second
    assert first.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
