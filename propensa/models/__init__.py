"""Boosted-tree and sequence models, with training and inference on Spark."""

import sys

from pyspark import cloudpickle

from propensa import settings

# Pickle the functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(settings)
