"""Spark jobs that prepare, augment, train on, score and evaluate photo-classification data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value, so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
