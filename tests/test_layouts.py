"""Test that single-file, partitioned and versioned table layouts produce the same results."""

from pathlib import Path

import pytest

from lotwatch.errors import Refused
from lotwatch.plans.ingest.uploads import upsert_observations
from lotwatch.sources.tables import read_table
from lotwatch.sources.versioned import VersionedTable
from lotwatch.streaming.runner import Pace
from lotwatch.streaming.summaries import start_season_targets, stream_season_targets
from tests.support import assert_matches_spec

pytestmark = pytest.mark.usefixtures("side_by_side")

PARTITIONED_BY = {"field_samples": "cleaning_version", "training_rows": "zafra"}


def partitioned(rows, folder, name):
    rows.write.partitionBy(PARTITIONED_BY[name]).parquet(
        str(folder / f"{name}.parquet")
    )


def loaded(rows, folder, name):
    for bucket in (0, 1):
        VersionedTable(rows.sparkSession, folder / name).append(
            rows.filter(f"pmod(hash(record_id), 2) = {bucket}")
        )
    rows.write.parquet(str(folder / name / "data" / "never-committed"))


def merged(rows, folder, name):
    loaded(rows, folder, name)
    VersionedTable(rows.sparkSession, folder / name).merge(
        rows.filter("hash(record_id) % 3 = 0"), ["record_id"]
    )


@pytest.mark.parametrize("store", [partitioned, loaded, merged])
@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (stream_season_targets, "field_samples", "infestation_status"),
        (upsert_observations, "field_samples", "merged_observations"),
    ],
)
def test_results_are_independent_of_storage_layout(
    spark, tiny_dir, tmp_path, store, job, table, statement
):
    (tmp_path / "sample_uploads.parquet").symlink_to(
        Path(tiny_dir) / "sample_uploads.parquet"
    )
    store(read_table(spark, tiny_dir, table), tmp_path, table)
    assert_matches_spec(job(spark, str(tmp_path)).toArrow(), statement, tiny_dir)


def test_restarted_stream_processes_newly_appended_rows(spark, tiny_dir, tmp_path):
    samples_df = read_table(spark, tiny_dir, "field_samples")
    source_table = VersionedTable(spark, tmp_path / "samples")
    for bucket in (0, 1):
        source_table.append(samples_df.filter(f"pmod(hash(record_id), 2) = {bucket}"))
        query = start_season_targets(spark, source_table.path, str(tmp_path / "status"))
        query.awaitTermination()
    assert_matches_spec(
        VersionedTable(spark, tmp_path / "status").read().toArrow(),
        "infestation_status",
        tiny_dir,
    )
    assert "rocksdb" in str(query.lastProgress).lower()


def test_stream_rejects_missing_or_unsupported_sources(spark, tiny_dir, tmp_path):
    with pytest.raises(Refused, match="lacks the table"):
        stream_season_targets(spark, str(tmp_path))
    with pytest.raises(Refused, match="nothing to read"):
        start_season_targets(spark, str(tmp_path / "absent"), str(tmp_path / "status"))
    for write_table, options in ((loaded, Pace(interval="1 minute")), (merged, Pace())):
        write_table(
            read_table(spark, tiny_dir, "field_samples"), tmp_path, write_table.__name__
        )
        with pytest.raises(Refused, match="only grows"):
            start_season_targets(
                spark,
                str(tmp_path / write_table.__name__),
                str(tmp_path / "status"),
                options,
            )
