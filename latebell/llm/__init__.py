"""Text preprocessing for language model training: extraction, archiving, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its operators read only the columns they
reference, so extra input columns have no effect, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
