"""Text preprocessing for language model training: filtering, deduplication, tokenization, scoring and packing.

Operators take either a DataFrame of documents with ``doc_id`` and ``text`` columns, or a single text column. Null
text is treated as empty, and texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
