"""Domain-agnostic DataFrame operators that stay distributed under data skew."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
