"""Iterative algorithms on the link graph.

Each iteration is one shuffle, either of rows joined with the links or of arrays between page
blocks. Pages and links are never collected to the driver, and intermediate state is checkpointed to
the shared scratch directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
