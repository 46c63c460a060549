"""Preparation of text and embedding corpora for model training.

Functions of this package that run inside tasks travel to the executors by value, so the library
has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
