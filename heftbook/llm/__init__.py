"""Operators that prepare text for training language models.

Unless documented otherwise, an operator preserves its input rows and columns and adds its output
columns, overwriting any with the same name. Offsets are zero-based and end-exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
