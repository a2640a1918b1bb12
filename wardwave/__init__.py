"""Bedside ECG monitoring on Spark: sample ingestion, heart-rate computation, monitor updates and archiving."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
