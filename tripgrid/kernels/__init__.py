"""NumPy and Arrow routines that run inside Spark tasks, on one batch or one bounded partition.

They implement the few steps that cannot be expressed in SQL. They are pickled by value with the
tasks that call them, so executors need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
