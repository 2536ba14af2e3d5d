"""Text corpus preparation for language-model training: extract, filter, deduplicate, score, mix.

Each operator is a module of DataFrame functions. ``queries`` applies them to the tables in a
data directory. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
