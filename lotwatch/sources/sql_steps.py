"""Run a directory of Spark SQL queries as a DAG.

Each ``NAME.sql`` file holds one query, a *step*, which other steps can reference by name. A numeric prefix, as in
``10_farm_years.sql``, is only for readability: steps run in dependency order, in parallel where possible.
``:name`` is a named parameter, which Spark binds as a value, so it is never interpolated into the SQL text. A step
whose name starts with ``check_`` is a data quality check: it selects invalid rows and fails the run if there are any.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from graphlib import CycleError, TopologicalSorter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.session import run_in_parallel
from lotwatch.sources import files
from lotwatch.sources.workspace import make_unique_path

_STEP_FILE_PATTERN = re.compile(r"(?:\d+_)?([a-z]\w*)\.sql", re.ASCII | re.IGNORECASE)
_CHECK_PREFIX = "check_"


@dataclass(frozen=True)
class SqlStep:
    """A single SQL query. ``reads`` holds the unqualified table names it references, in lowercase."""

    file_name: str
    text: str
    reads: frozenset[str]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, file_name: str) -> SqlStep:
        """Load a step, using Spark's parser to find its table references and reject anything but a single query."""
        sql_text = files.read_text(spark, files.join(folder, file_name))
        with _wrap_analysis_errors(file_name):
            plan = (
                spark._jsparkSession.sessionState()
                .sqlParser()
                .parsePlan(_wrap_as_query(sql_text))
                .treeString()
            )
        tables = re.findall(r"'UnresolvedRelation \[(\w+)\]", plan)
        cte_names = [
            name
            for names in re.findall(r"\bCTE \[(.*?)\]", plan)
            for name in names.split(", ")
        ]
        return cls(
            file_name,
            sql_text,
            frozenset(map(str.lower, tables)) - frozenset(map(str.lower, cte_names)),
        )

    def query(self, spark: SparkSession, parameters: Mapping[str, object]) -> DataFrame:
        with _wrap_analysis_errors(self.file_name):
            return spark.sql(_wrap_as_query(self.text), dict(parameters))

    def description(self, n_rows: int) -> dict:
        digest = hashlib.sha256(self.text.encode()).hexdigest()
        return {
            "file": self.file_name,
            "sha256": digest,
            "reads": sorted(self.reads),
            "rows": n_rows,
        }


class SqlSteps:
    """A DAG of SQL ``steps``, keyed by name. ``waves`` groups them into levels that depend only on earlier levels."""

    def __init__(self, spark: SparkSession, folder: str):
        if not files.is_folder(spark, folder):
            raise Refused(f"There is no folder of SQL steps at {folder}")
        self.steps: dict[str, SqlStep] = {}
        for file_name in files.list_names(spark, folder):
            if file_name.lower().endswith(".sql"):
                name_match = _STEP_FILE_PATTERN.fullmatch(file_name)
                if not name_match or name_match[1].lower() in self.steps:
                    raise Refused(
                        f"{file_name} needs a name of letters, digits and underscores that no other step has"
                    )
                self.steps[name_match[1].lower()] = SqlStep.load(
                    spark, folder, file_name
                )
        self.waves = _group_by_dependency_level(
            {name: step.reads & self.steps.keys() for name, step in self.steps.items()}
        )

    @property
    def inputs(self) -> set[str]:
        """Names of the external tables, which are referenced by a step but not produced by any."""
        return {
            name for step in self.steps.values() for name in step.reads
        } - self.steps.keys()

    def check(
        self, spark: SparkSession, parameters: Mapping[str, object]
    ) -> dict[str, DataFrame]:
        """Return each step's DataFrame without executing it, raising ``Refused`` if a step is invalid.

        The input tables must already be registered as views in ``spark``.
        """
        return self._define(spark, parameters, lambda name, df: df)

    def run(
        self, spark: SparkSession, parameters: Mapping[str, object]
    ) -> dict[str, DataFrame]:
        """Materialize each step once in the checkpoint directory. Raise ``Refused`` if a check step returns rows."""
        folder = make_unique_path(spark, "steps")

        def materialize(name: str, df: DataFrame) -> DataFrame:
            path = files.join(folder, name)
            df.write.parquet(path)
            df = spark.read.schema(df.schema).parquet(path)
            if name.startswith(_CHECK_PREFIX) and (n_rows := df.count()):
                sample_row = df.first().asDict()
                raise Refused(
                    f"{self.steps[name].file_name} finds {n_rows} rows, such as {sample_row}; all are in {path}"
                )
            return df

        return self._define(spark, parameters, materialize)

    def _define(
        self,
        spark: SparkSession,
        parameters: Mapping[str, object],
        process_step: Callable[[str, DataFrame], DataFrame],
    ) -> dict[str, DataFrame]:
        def register_view(name: str) -> DataFrame:
            df = self.steps[name].query(spark, parameters)
            if len({column.lower() for column in df.columns}) < len(df.columns):
                raise Refused(
                    f"{self.steps[name].file_name} gives two columns the same name"
                )
            df = process_step(name, df)
            df.createOrReplaceTempView(name)
            return df

        results = {}
        for level in self.waves:
            results.update(
                zip(
                    level,
                    run_in_parallel(
                        spark, [partial(register_view, name) for name in level]
                    ),
                )
            )
        return results


def _wrap_as_query(sql_text: str) -> str:
    """Wrap the SQL in parentheses so that DDL and DML statements fail with a syntax error."""
    return (
        "(" + re.sub(r";\s*(--.*\s*)*\Z", "", sql_text.removeprefix("\ufeff")) + "\n)"
    )


def _group_by_dependency_level(dependencies: Mapping[str, set[str]]) -> list[list[str]]:
    sorter = TopologicalSorter(dependencies)
    levels = []
    try:
        sorter.prepare()
    except CycleError as error:
        raise Refused(
            f"The steps read one another in a circle: {' -> '.join(error.args[1])}"
        ) from None
    while sorter.is_active():
        levels.append(sorted(sorter.get_ready()))
        sorter.done(*levels[-1])
    return levels


@contextmanager
def _wrap_analysis_errors(file_name: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise Refused(f"{file_name}: {str(error).strip().splitlines()[0]}") from error
