"""Corpus operators for training data: quality, deduplication, sharding, packing.

Each module holds one operator as functions over DataFrames and the query that
applies it to a folder of tables. Functions that run in Python workers travel
with the plan, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
