"""Spark jobs for rating statistics, recommendations and review analysis on a movie site."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value, so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
