"""Operators that prepare a text corpus for language-model training.

They take documents as a DataFrame with ``doc_id bigint`` and ``text string``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
