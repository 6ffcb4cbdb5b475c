"""Text preprocessing for language-model training: filtering, deduplication, privacy, tokenisation and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- each input row produces one output row, including duplicates, so empty input produces empty output;
- null text is treated as an empty string, and text is never truncated;
- other columns pass through, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
