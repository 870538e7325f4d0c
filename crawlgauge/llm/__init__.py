"""Prepare crawled text as training data for language models.

The operators read documents from the ``doc_id`` and ``text`` columns. Those that take a
``Scratch`` materialize intermediate tables there and return DataFrames that read from it, so
losing an executor only reruns its active tasks. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
