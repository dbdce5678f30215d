"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and tokenization.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
