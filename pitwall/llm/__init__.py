"""Prepare text corpora for language-model training: filtering, deduplication, scrubbing, counting and mixing.

The operators take a table of documents with ``doc_id`` and ``text``; ``corpus`` defines their shared conventions.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
