"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Unless documented otherwise, operators read the columns ``doc_id`` (long) and ``text`` (string).
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
