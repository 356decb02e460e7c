"""Test helpers for comparing results and building small input DataFrames."""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.sql import to_ddl
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.schemas import OBSERVATION_FLAGS, TABLES
from lotwatch.specs import build_spec_sql


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the test tables in {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_spec(spec_name: str, data_dir: str) -> pa.Table:
    """Run a SQL spec in DuckDB against the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(build_spec_sql(spec_name)).to_arrow_table()


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets (ignoring order), comparing floats within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [
            str(row[name]) for name in sorted(row) if name not in float_columns
        ]
        float_values = [row[name] for name in sorted(float_columns)]
        return exact_values, [
            (2, 0) if value is None else (1, 0) if math.isnan(value) else (0, value)
            for value in float_values
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_matches_spec(actual: pa.Table, spec_name: str, data_dir: str) -> None:
    expected = run_spec(spec_name, data_dir)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_earliest_season_rows(dataset: pa.Table, n_rows: int) -> list[dict]:
    return sorted(
        dataset.to_pylist(), key=lambda row: (row["target_rainy_year"], row["lot_key"])
    )[:n_rows]


def make_table_df(
    spark: SparkSession, table_name: str, rows: list[dict], **defaults
) -> DataFrame:
    """Build a DataFrame with a source table's schema. Columns missing from both a row and ``defaults`` are null."""
    columns = TABLES[table_name]
    assert all(column in columns for row in rows for column in row)
    return create_literal_df(
        spark,
        [[{**defaults, **row}.get(column) for column in columns] for row in rows],
        to_ddl(columns),
    )


def make_samples_df(spark: SparkSession, *samples: tuple) -> DataFrame:
    """Build field samples from (lot, day, nymphs per stem) tuples, each with an optional dict of column overrides."""
    rows = [
        {
            "record_id": f"sample-{index}",
            "environmental_lot_key": lot,
            "productivity_lot_key": f"p-{lot}",
            "fecha": date.fromisoformat(day),
            "ingested_at_utc": datetime.fromisoformat(day).replace(tzinfo=timezone.utc),
            "ninfas_tallo": nymphs,
            **(overrides[0] if overrides else {}),
        }
        for index, (lot, day, nymphs, *overrides) in enumerate(samples)
    ]
    return make_table_df(
        spark,
        "field_samples",
        rows,
        zafra="2019/2020",
        **dict.fromkeys(OBSERVATION_FLAGS, False),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_bytes_read(spark: SparkSession) -> int:
    """Return total bytes read from files. The counter is JVM-wide, so tests that use it cannot run concurrently."""
    return sum(
        fs_stats.getBytesRead()
        for fs_stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def get_single_path(paths) -> Path:
    (path,) = paths
    return path


def load_json(path: Path):
    return json.loads(Path(path).read_text("utf-8"))


def load_csv_parts(csv_dir: Path) -> pd.DataFrame:
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(Path(csv_dir).glob("part-*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)
