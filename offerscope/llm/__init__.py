"""Prepare text for language-model training: filtering, deduplication, mixing and packing.

Nothing else in the library imports this package. Its task functions are pickled by value and
shipped to the executors, so it only needs to be installed where the job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
