"""Anomaly detection and time-series analytics for electrical-grid telemetry, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors don't need this package installed, only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
