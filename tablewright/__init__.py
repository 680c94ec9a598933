"""Tablewright provides Spark jobs that turn messy tables into model-ready data and score them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
