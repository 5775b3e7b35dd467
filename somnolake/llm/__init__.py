"""Prepare text corpora for language model training: filter, deduplicate, mix, format, pack.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run this package's task functions without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
