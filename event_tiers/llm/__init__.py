"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; :mod:`.jobs` applies
them to a folder of tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so these need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
