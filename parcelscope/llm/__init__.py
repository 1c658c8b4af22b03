"""Text corpus preprocessing for language model training.

Spark handles partitioning, joins and aggregation; within a task, texts are processed in batches as
NumPy arrays. Row-level steps are column functions, which leave all other columns unchanged
regardless of their names. Cross-row steps take a DataFrame, read only the columns they specify and
return a new DataFrame. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
