"""Text corpus preprocessing for language model training: reading, filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
