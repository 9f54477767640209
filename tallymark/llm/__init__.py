"""Prepare text corpora for training language models: extract, identify, scan, deduplicate, rank and tokenize.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text`` and read no other columns unless documented. Additional
columns can have any name without colliding with internal ones, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
