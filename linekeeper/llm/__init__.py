"""Operators that prepare a text corpus for training a language model.

Document operators read the columns ``doc_id`` and ``text``. Those with a ``keep`` argument return
the listed passthrough columns, followed by their output columns. Other columns are ignored, so
their names cannot collide, and an output column replaces a passthrough column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
