"""Test key lookups on stored tables."""

import pytest

from lotwatch.errors import Refused
from lotwatch.operators.constraints import TableConstraints, find_batch_key_conflicts
from lotwatch.plans.ingest.lookup import find_observations, store_observations
from lotwatch.plans.ingest.observations import OBSERVATION_KEYS
from lotwatch.sources import key_index
from lotwatch.sources.key_index import KeyIndex
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.tables import read_table
from lotwatch.sources.versioned import VersionedTable
from tests.support import assert_same_rows, get_bytes_read, rows_of

KEYS = {"record": ("record",), "position": ("sheet", "line")}


def derive_key_columns(df):
    return df.selectExpr(
        "md5(string(id)) AS record",
        "string(id div 100) AS sheet",
        "int(id % 100) AS line",
    )


def test_index_finds_small_delivery_conflicts_without_full_scan(spark, tmp_path):
    spark = spark.newSession()
    # Hadoop's bytes-read metric excludes vectored reads, and the default buffer would span eight Parquet pages.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    spark.conf.set("fs.file.impl.disable.cache", "true")
    spark.conf.set("io.file.buffer.size", "4096")
    table = VersionedTable(spark, tmp_path)
    table.append(derive_key_columns(spark.range(0, 2_000_000, numPartitions=50)))
    index = KeyIndex(table, KEYS, entries_per_bucket=500_000)
    index.update()
    ids = [5, 6, 1_700_000, *range(3_000_000, 3_000_097)]
    lines_df = derive_key_columns(
        create_literal_df(spark, zip(ids), "id long")
    ).selectExpr("*", "1 AS batch")
    constraints = TableConstraints(
        dict(lines_df.dtypes), unique_keys=list(KEYS.values())
    )

    bytes_before = get_bytes_read(spark)
    candidates_df = index.candidates(lines_df, KEYS)
    conflicts = sorted(
        find_batch_key_conflicts(lines_df, candidates_df, constraints, "batch")[
            1
        ].collect()
    )
    index_bytes = get_bytes_read(spark) - bytes_before
    assert len(conflicts) == 6 and conflicts == sorted(
        find_batch_key_conflicts(lines_df, table.read(), constraints, "batch")[
            1
        ].collect()
    )
    scan_bytes = get_bytes_read(spark) - bytes_before - index_bytes
    assert index_bytes < scan_bytes / 8 and candidates_df.count() == 2 * 40_000


def test_lookup_by_each_key_returns_full_rows_including_unindexed_appends(
    spark, tiny_dir, tmp_path
):
    samples_df = read_table(spark, tiny_dir, "field_samples")
    splits = [
        samples_df.filter(f"pmod(hash(record_id), 3) = {bucket}") for bucket in range(3)
    ]
    store_observations(splits[0], str(tmp_path))
    store_observations(splits[1], str(tmp_path))
    VersionedTable(spark, tmp_path).append(splits[2])
    stored_rows = rows_of(samples_df)
    for key_name, columns in OBSERVATION_KEYS.items():
        stored_keys = [tuple(row[column] for column in columns) for row in stored_rows]
        lookup_keys = {
            *stored_keys[::40],
            (None,) * len(columns),
            ("absent",) * len(columns),
        }
        expected = [
            row
            for row, key in zip(stored_rows, stored_keys)
            if key in lookup_keys and None not in key
        ]
        assert_same_rows(
            rows_of(find_observations(spark, str(tmp_path), key_name, lookup_keys)),
            expected,
        )
    for key_name, key in (("farm", ["1"]), ("position", ["one part"])):
        with pytest.raises(Refused):
            find_observations(spark, str(tmp_path), key_name, [key])


@pytest.mark.parametrize("exceeded", [None, "MAX_PROBED_KEYS", "MAX_NAMED_FILES"])
def test_updated_row_matches_only_its_new_key(spark, tmp_path, monkeypatch, exceeded):
    def make_df(*rows):
        return create_literal_df(
            spark, rows, "record string, sheet string, line int"
        ).coalesce(1)

    if exceeded:
        monkeypatch.setattr(key_index, exceeded, 0)
    make_df(("a", "x", 1), ("b", "x", 2), ("c", "y", 3)).write.partitionBy(
        "sheet"
    ).parquet(str(tmp_path / "old"))
    table = VersionedTable(spark, tmp_path / "new").start_from(
        str(tmp_path / "old"), make_df().schema
    )
    table.merge(make_df(("a", "x", 9)), ["record"])
    index = KeyIndex(table, KEYS)
    index.update()
    positions_df = create_literal_df(
        spark, [("x", 1), ("x", 2), ("x", 2), ("X", 9)], "sheet string, line long"
    )
    assert index.matching("position", positions_df).collect() == [("b", "x", 2)]
    assert index.matching("record", make_df(("a", None, None))).collect() == [
        ("a", "x", 9)
    ]
    assert index.matching("record", make_df()).isEmpty()
