"""Ingest, validate, store and analyse market candles with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python functions that run inside tasks, so this package does not need
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
