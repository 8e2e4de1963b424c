"""LLM text preprocessing: filtering, deduplication, formatting and tokenization.

Operators take DataFrames and read only their documented columns, so other columns may have any
name. Null text is treated as empty, and empty input produces empty output. Text is never
truncated; a task loads each text fully into memory unless the operator documents that it reads in
slices. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
