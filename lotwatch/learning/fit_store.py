"""Cache of fitted models in the shared checkpoint directory, keyed by a fingerprint of all inputs to the fit.

Boosting scans the data several times for each of hundreds of trees, and several jobs need the same model for
evaluation, explanation or scoring. Fits from earlier sessions can optionally be reused to resume an interrupted search.
"""

from __future__ import annotations

import hashlib
import inspect
import threading
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lotwatch
from lotwatch.learning import boosting, inputs, leaf_penalties, models
from lotwatch.learning.boosting import EarlyStopping
from lotwatch.learning.inputs import TrainingSet
from lotwatch.learning.models import Model, fit_model, resolve_params
from lotwatch.learning.settings import RunSettings
from lotwatch.sources import files
from lotwatch.sources.workspace import make_unique_path, get_checkpoint_dir

# One lock per cache entry, so a thread waits if another is already fitting the same model.
_FIT_LOCKS: dict[str, threading.Lock] = {}


def fit_or_load_model(
    training_set: TrainingSet,
    settings: RunSettings,
    params: Mapping[str, float],
    stopping: EarlyStopping | None = None,
) -> Model:
    """Fit a model with ``fit_model``, or load it from the cache if the same rows and settings were fitted before."""
    family = settings.model
    seed = settings.random_seed
    spark = training_set.rows.sparkSession
    if settings.reuse_fits == "no":
        return fit_model(family, training_set, params, seed, stopping)
    cache_key = (
        (
            lotwatch.__version__,
            spark.version,
            family,
            resolve_params(family, params),
            seed,
        ),
        # The cache may outlive a change to the training code, so the source is part of the key.
        [
            inspect.getsource(module)
            for module in (boosting, inputs, leaf_penalties, models)
        ],
        settings.reuse_fits == "session" and spark.sparkContext.applicationId,
        (training_set.encoder, _fingerprint_rows(training_set.rows)),
        stopping and (stopping.patience, _fingerprint_rows(stopping.rows)),
    )
    cache_dir = files.join(
        get_checkpoint_dir(spark),
        "lotwatch",
        "fits",
        hashlib.sha256(repr(cache_key).encode()).hexdigest(),
    )
    # The manifest is written after the model, so it always points to a complete model.
    manifest_path = files.join(cache_dir, "fit.json")
    with _FIT_LOCKS.setdefault(cache_dir, threading.Lock()):
        if files.exists(spark, manifest_path):
            return Model.load(spark, files.read_json(spark, manifest_path)["model"])
        model = fit_model(family, training_set, params, seed, stopping)
        model_path = make_unique_path(spark, "model", cache_dir)
        model.save(spark, model_path)
        with suppress(FileExistsError):
            files.write_json(spark, manifest_path, {"model": model_path})
        return model


def _fingerprint_rows(df: DataFrame) -> tuple:
    """Return an order-independent fingerprint made of two sums of salted row hashes."""
    hashes = (
        F.xxhash64(F.lit(salt), F.to_json(F.struct("*"))).cast("decimal(38, 0)")
        for salt in (0, 1)
    )
    return tuple(df.agg(*map(F.sum, hashes)).first())
