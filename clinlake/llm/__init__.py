"""Operators that turn raw pages, documents and chat logs into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- operators that add columns overwrite existing columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
