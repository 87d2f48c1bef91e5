"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Operators that add columns overwrite input columns of the
same name and pass all others through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code that runs in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
