"""Tests for versioned tables, JSON reports and checkpoint directories."""

import hashlib
import math
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.sources import files, workspace
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.versioned import VersionedTable
from tests.support import get_physical_plan


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key int, value string").coalesce(1)


def list_data_files(table):
    return {
        part_file
        for folder in table.folders
        for part_file in Path(table.location(folder)).glob("*.parquet")
    }


def test_append_merge_and_replace_where_apply_in_order(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "with space")
    table.append(make_key_value_df(spark, (1, "a"), (2, "b"), (None, "unkeyed")))
    table.append(make_key_value_df(spark, (3, "c")))
    snapshot_df = table.read()
    table.merge(make_key_value_df(spark, (2, "B"), (4, "d")), ["key"])
    table.append(make_key_value_df(spark, (2, "later")))
    table.merge(make_key_value_df(spark, (5, "c")), ["value"])
    table.replace_where(make_key_value_df(spark, (1, "x"), (1, "y")), F.col("key") == 1)

    reopened = VersionedTable(spark, table.path)
    assert reopened.version == 6 and snapshot_df.count() == 4
    assert sorted(row.value for row in reopened.read().collect()) == [
        "B",
        "c",
        "d",
        "later",
        "unkeyed",
        "x",
        "y",
    ]


def test_merge_across_partitions_writes_only_upserted_rows(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(
        spark.range(16_000)
        .selectExpr("int(id) AS key", "'old' AS value")
        .repartition(16, "key")
    )
    initial_files = list_data_files(table)
    table.merge(
        make_key_value_df(spark, *((key * 160, "new") for key in range(100))), ["key"]
    )
    assert len(initial_files) == 16 and initial_files < list_data_files(table)
    assert (
        sum(
            len(pd.read_parquet(part_file))
            for part_file in list_data_files(table) - initial_files
        )
        == 100
    )
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 15_900,
        "new": 100,
    }


@pytest.mark.parametrize("n_stored", [3, 20_000])
def test_read_returns_latest_upsert_per_key_before_and_after_compaction(
    spark, tmp_path, n_stored
):
    expected = {key: str(key) for key in range(n_stored)}
    VersionedTable(spark, tmp_path).replace(make_key_value_df(spark, *expected.items()))
    table = VersionedTable(spark, tmp_path)
    for merge_index in range(8):
        updates = dict.fromkeys([merge_index % 3, -merge_index], f"merge {merge_index}")
        table.merge(make_key_value_df(spark, *updates.items()), ["key"])
        expected |= updates
    uncompacted_df = table.read()
    table.compact()
    assert (
        sorted(uncompacted_df.collect())
        == sorted(table.read().collect())
        == sorted(expected.items())
    )
    assert len(table.folders) == 1 and "Exchange" not in get_physical_plan(table.read())


def test_initialising_from_files_or_table_leaves_source_unchanged(spark, tmp_path):
    source_path = tmp_path / "old table.parquet"
    schema = "key int, value string"
    make_key_value_df(spark, (1, "a"), (2, "b")).toPandas().to_parquet(source_path)
    original_bytes = source_path.read_bytes()
    table = VersionedTable(spark, tmp_path / "new").start_from(str(source_path), schema)
    table.merge(make_key_value_df(spark, (2, "B")), ["key"])
    derived_table = VersionedTable(spark, tmp_path / "newer").start_from(
        table.path, schema
    )
    derived_table.merge(make_key_value_df(spark, (1, "A")), ["key"])
    assert sorted(table.read().collect()) == [(1, "a"), (2, "B")]
    assert sorted(derived_table.read().collect()) == [(1, "A"), (2, "B")]
    assert source_path.read_bytes() == original_bytes


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(make_key_value_df(spark, (1, "a")))
    stale_table = VersionedTable(spark, tmp_path)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(4).selectExpr(
                "int(id) AS key", "if(id = 3, raise_error('stopped'), 'x') AS value"
            )
        )
    with pytest.raises(Refused, match="do not fit"):
        table.append(spark.range(1))
    table.append(make_key_value_df(spark, (2, "b")))
    with pytest.raises(FileExistsError):
        stale_table.append(make_key_value_df(spark, (3, "c")))
    assert sorted(VersionedTable(spark, tmp_path).read().collect()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_json_reports_are_valid_and_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "deep" / "report.json")
    files.write_json(spark, path, {"año": [math.nan, 1.5]})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"año": ["nan", 1.5]}


def test_temporary_checkpoints_are_deleted_on_exit(spark):
    with workspace.temporary_checkpoints(spark) as checkpoint:
        df = checkpoint(spark.range(3))
        part_files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 3 and all(part_file.exists() for part_file in part_files)
    assert not any(part_file.parent.parent.exists() for part_file in part_files)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
