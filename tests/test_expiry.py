"""Tests that storage stays bounded across batches and a run deletes only the files it created."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from propensa.sources.files import ManagedDirectories
from propensa.sources.tables import create_literal_df
from propensa.sources.versioned import KeyedTable
from propensa.sources.workspace import checkpoint, scratch


@pytest.mark.parametrize("by", [None, "half"])
def test_retention_bounds_storage_and_preserves_directories_from_other_runs(
    spark, tmp_path, by
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], by, fan_in=2, retain=2)

    def append_batch(table, version):
        changes = {version % 3: version, 4: version}
        rows = [(key, key % 2, value) for key, value in changes.items()]
        table.append(
            create_literal_df(spark, rows, "key int, half int, value int").coalesce(1),
            version,
        )
        return changes

    expected = append_batch(open_table(), 0)
    (tmp_path / "version=5").mkdir()
    (tmp_path / "version=5" / "notes.txt").write_text("keep me")
    existing_paths = set(tmp_path.rglob("*"))
    table = open_table()
    file_counts = []
    for version in [*range(1, 11), *range(10, 21)]:
        expected |= append_batch(table, version)
        file_counts.append(len(set(tmp_path.rglob("*.parquet")) - existing_paths))

    assert max(file_counts) <= (12 if by else 7)
    assert len(list(tmp_path.glob("version=*"))) <= 10
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert dict(table.read().select("key", "value").collect()) == expected
    assert table.read(before=20).filter("key = 4").first().value == 19
    assert table.unlisted() == [f"{tmp_path}/version=0/attempt=0"]


def test_scratch_removes_only_checkpoints_created_in_its_scope(spark):
    outer_df = checkpoint(spark.range(3))
    with scratch(spark):
        scoped_df = checkpoint(spark.range(5))
        files = [Path(urlsplit(path).path) for path in scoped_df.inputFiles()]
        assert scoped_df.count() == 5 and all(path.exists() for path in files)
    assert files and not any(path.exists() for path in files)
    assert outer_df.count() == 3


def test_preexisting_directory_cannot_be_reserved_or_removed(spark, tmp_path):
    directories = ManagedDirectories(spark)
    with pytest.raises(FileExistsError):
        directories.reserve(str(tmp_path))
    with pytest.raises(PermissionError):
        directories.remove(str(tmp_path))
    assert tmp_path.exists()
