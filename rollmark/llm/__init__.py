"""Operators that prepare a text corpus for language-model training.

Documents are rows with `doc_id` and `text` columns. Operators select only the columns they need, so extra columns
never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
