"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text``. Per-document operations are column functions;
cross-document operators take and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
