"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions run in tasks travel with the job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
