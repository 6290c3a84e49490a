"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its functions travel to the executors with each
job, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
