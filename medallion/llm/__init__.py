"""Operators for preparing text, page and vector corpora for model training.

Each module holds one operator over plain DataFrames; ``queries`` applies
them to the corpus tables of a folder. Functions that run inside Python
workers are shipped by value, so executors need this package's dependencies
but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
