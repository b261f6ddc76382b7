"""Operators that prepare a text corpus for training a language model.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``. The rest of the library does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
