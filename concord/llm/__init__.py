"""Preparing text corpora for training language models: cleaning, de-duplication, mixing, scoring and token files."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
