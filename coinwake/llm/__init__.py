"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite existing
columns of the same name and preserve the rest. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
