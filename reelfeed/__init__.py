"""Spark jobs that build a title catalog from delivered title files and a live rating feed."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
