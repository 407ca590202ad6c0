"""Text corpus preprocessing for language-model training: filtering, deduplication, mixing and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
