"""Preparing text, vectors and web pages for training language models.

Every operator takes a DataFrame and returns one; ``jobs`` applies them to
whole tables. Functions of this package that run inside tasks are shipped to
the Python workers by value, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
