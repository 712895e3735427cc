"""Operators for preparing text, web pages and vectors for model training."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so that executors need
# numpy, pyarrow and xxhash, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
