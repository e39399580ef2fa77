"""Text corpus preparation for language model training: cleaning, deduplication, scoring, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
