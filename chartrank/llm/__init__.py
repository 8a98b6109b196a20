"""Preparation of text corpora: filtering, deduplication, decontamination, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so that executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
