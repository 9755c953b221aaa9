"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``reports`` applies the
operators to a folder of input tables.  Functions that run inside tasks are
shipped with each job, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
