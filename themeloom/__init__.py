"""Themeloom uses Spark to find and describe themes in large collections of free-text answers.

``functions`` holds column expressions and array helpers, ``operators`` the DataFrame
transformations, ``sources`` the readers and writers, and ``plans`` and ``streaming`` the batch
and streaming jobs composed from them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
