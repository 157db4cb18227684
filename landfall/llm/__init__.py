"""Operators that prepare text corpora for language-model training.

Their Python functions travel to the executors by value, so the package need not be installed there.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
