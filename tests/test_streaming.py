"""Test that streaming output matches batch output regardless of micro-batching, arrival order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lotwatch.operators.metrics import LABEL, SCORE
from lotwatch.sources.versioned import VersionedTable
from lotwatch.streaming import ingestion, summaries
from lotwatch.streaming.runner import Pace
from tests.brute_force import roc_auc
from tests.support import assert_matches_spec, assert_same_rows, rows_of, run_spec

pytestmark = pytest.mark.usefixtures("side_by_side")

SMALL_MODEL_PARAMS = {"n_trees": 8, "max_depth": 2, "learning_rate": 0.4}


def run_stream_with_restart(
    spark, start_query, table_name: str, data_dir: str, tmp_path: Path
) -> str:
    """Stream a table in random order as three files, with a table rewrite and a restart that replays batch 1."""
    source_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(len(source_table)), len(source_table)
    )
    source_dir = tmp_path / "arrivals"
    target_dir = tmp_path / "target"
    source_dir.mkdir()

    def write_and_process(*file_indices, **stream_options):
        for file_index in file_indices:
            pq.write_table(
                source_table.take(shuffled_indices[file_index::3]),
                source_dir / f"{file_index}.parquet",
            )
        start_query(
            spark,
            str(source_dir),
            str(target_dir),
            Pace(files_per_batch=1, **stream_options),
        ).awaitTermination()

    write_and_process(0, 1, batches_per_rewrite=1)
    # Simulate a failure after batch 1 was written but before Spark committed it to the checkpoint.
    for name in ("1", ".1.crc"):
        (target_dir / "_checkpoint" / "commits" / name).unlink()
    write_and_process(2)
    return str(target_dir)


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (summaries.start_season_targets, "field_samples", "infestation_status"),
        (summaries.start_climate_annual, "lot_climate", "rainy_season_weather"),
        (summaries.start_recall_monitor, "risk_scores", "recall_monitor"),
    ],
)
def test_streaming_aggregates_match_batch_results(
    spark, rough_dir, tmp_path, start, table, statement
):
    target_dir = run_stream_with_restart(spark, start, table, rough_dir, tmp_path)
    assert_matches_spec(
        VersionedTable(spark, target_dir).read().toArrow(), statement, rough_dir
    )


def test_each_line_is_ingested_or_quarantined_exactly_once(spark, data_dir, tmp_path):
    target_dir = run_stream_with_restart(
        spark, ingestion.start_upload_ingest, "sample_uploads", data_dir, tmp_path
    )
    expected = run_spec("newest_upload_lines", data_dir)
    records = rows_of(
        ingestion.read_ingested_records(spark, target_dir).select(
            *expected.column_names
        )
    )
    assert_same_rows(records, expected.to_pylist())
    n_quarantined = (
        VersionedTable(spark, f"{target_dir}/{ingestion.QUARANTINE_TABLE}")
        .read()
        .count()
    )
    n_input_lines = pq.read_metadata(Path(data_dir) / "sample_uploads.parquet").num_rows
    assert sum(record["n_lines"] for record in records) + n_quarantined == n_input_lines
