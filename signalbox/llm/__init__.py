"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and long texts are never truncated;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of name, and the ``drop_...`` filters pass them through unchanged;
- results are independent of row order and partitioning.

Data that must survive executor loss is written to the directory set in ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
