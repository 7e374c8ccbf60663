"""Operators that prepare a document corpus for language model training.

Each operator reads only its documented columns. It returns one row per input row, containing the
passthrough columns listed in `keep` and its own output columns. An output column replaces a
passthrough column of the same name. Empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
