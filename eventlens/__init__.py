"""eventlens: batch and streaming event analytics on Spark.

Jobs over service logs, account transactions, shop order and browse events,
a product catalogue, user profiles and text files. Every job is a function
from DataFrames to a DataFrame, built from Spark SQL expressions so that
Catalyst can prune columns, push filters into the scan and combine
aggregates map-side before any shuffle.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run inside Python tasks
# (pandas folds, sketches, per-task clients) are shipped by value, so
# executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
