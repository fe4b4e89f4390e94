"""Operators that prepare text and embeddings for training language models.

Each module defines one DataFrame operator, and `jobs` applies them to the tables in a data directory.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
