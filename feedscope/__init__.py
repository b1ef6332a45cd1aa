"""Product analytics, experiment analysis and anomaly alerts over feed and messenger logs, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so tasks include the code they need and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
