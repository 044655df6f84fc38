"""Ride-demand analytics on Spark: from raw taxi exports to relocation weights per stand."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside Python tasks by value, so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
