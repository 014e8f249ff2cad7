"""Outliers, k-center clustering and frequent items for large point sets and item streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers used in tasks are serialized with them. Executors
# need NumPy, pandas and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
