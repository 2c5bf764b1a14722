"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python functions of this package travel with the tasks that run them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
