"""Preparing text corpora for training language models: filtering, de-duplication, search, mixing, packing.

Functions that run in Python on the executors travel with their task, so workers need no copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
