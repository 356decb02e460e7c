from __future__ import annotations

import inspect
import math
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwatch.plans.ingest.observations import OBSERVATION_CONSTRAINTS
from lotwatch.session import build_session
from lotwatch.sources.schemas import OBSERVATION_FLAGS, TABLES
from tests.support import get_data_dir

# Non-nullable columns of each table.
REQUIRED_COLUMNS = {
    "field_samples": {*OBSERVATION_CONSTRAINTS.required, *OBSERVATION_FLAGS},
    "sample_uploads": {"line_id", "upload_id"},
    "training_rows": {"record_id", "zafra"},
    "risk_scores": {"score_id", "model_name", "zafra"},
}
# Synthetic edge-case values to inject into the test data.
EDGE_CASE_VALUES = {
    pa.string(): [
        None,
        "",
        " ",
        "nan-nan",
        " 07 ",
        'Ñandú, "sur"\r\nlínea',
        "😀",
        "ｶ",
        "2020-01-31\n",
        "__MISSING__",
    ],
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 1.0],
    pa.int32(): [None, 0, -1, 2020],
}


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory):
    """Run a module's selected tests concurrently in a thread pool, because small Spark jobs leave most cores idle.

    The module's tests must be independent, and use no function-scoped fixture other than ``tmp_path``.
    """

    def resolve_kwargs(test) -> dict:
        provided = {
            "tmp_path": tmp_path_factory.mktemp("test"),
            **getattr(getattr(test, "callspec", None), "params", {}),
        }
        param_names = inspect.signature(test.function).parameters
        return {
            name: provided[name] if name in provided else request.getfixturevalue(name)
            for name in param_names
        }

    kwargs_by_test = {
        test: resolve_kwargs(test)
        for test in request.session.items
        if test.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(test.function, **kwargs)
        for test, kwargs in kwargs_by_test.items()
    }
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of a test already submitted by ``side_by_side`` instead of running it again."""
    if "side_by_side" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["side_by_side"][pyfuncitem].result()
    return True


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Copy the tables, injecting edge cases their constraints allow: nulls, NaN, infinities, unusual text and duplicates."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(Path(data_dir) / f"{name}.parquet")
        if name not in REQUIRED_COLUMNS:
            table = pa.concat_tables(
                [table, table.take(rng.sample(range(len(table)), len(table) // 5))]
            )
        injection_rate = 0.004 if name in ("sample_uploads", "lot_climate") else 0.06
        for index, field in enumerate(table.schema):
            if field.name not in REQUIRED_COLUMNS.get(name, ()):
                edge_cases = EDGE_CASE_VALUES.get(field.type, [None])
                values = [
                    rng.choice(edge_cases) if rng.random() < injection_rate else value
                    for value in table[index].to_pylist()
                ]
                table = table.set_column(index, field, pa.array(values, field.type))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
