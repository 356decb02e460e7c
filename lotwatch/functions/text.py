"""Expressions for categorical string columns."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LEVEL = "__MISSING__"


def to_category_level(value: str) -> str:
    """Return a SQL expression that casts the value to a string and maps null to ``MISSING_LEVEL``."""
    return f"coalesce(CAST({value} AS STRING), '{MISSING_LEVEL}')"


def _upper_nfkd(values: pa.Array) -> pa.Array:
    return pa.array(
        [
            value and unicodedata.normalize("NFKD", value.upper())
            for value in values.to_pylist()
        ],
        pa.string(),
    )


def normalise_text(value: Column | str) -> Column:
    """Normalise text for matching: upper-case it, apply NFKD and keep only A-Z and 0-9. Empty results become null.

    Spark has no Unicode normalisation, so that step runs in a Python UDF. Apply this to distinct values.
    """
    decomposed = F.arrow_udf(_upper_nfkd, "string")(value)
    return F.nullif(F.regexp_replace(decomposed, "[^A-Z0-9]+", ""), F.lit(""))
