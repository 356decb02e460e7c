"""Seasonal pest-risk analytics for cane lots on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers used in tasks are serialised with them and executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
