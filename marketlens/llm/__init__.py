"""Preparing text corpora for training language models.

Each module holds one operator over documents, vectors, pages or
conversations, taking and returning DataFrames; ``reports`` applies them to a
folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs that run them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
