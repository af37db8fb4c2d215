"""Operators that turn a collection of pages and documents into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
