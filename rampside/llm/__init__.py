"""Text corpus preprocessing for LLM training: scan, filter, deduplicate, mix and pack.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. In general:

- Each input row is a document and produces its own result, including duplicate rows and rows
  with a null `doc_id`. Empty input produces empty output.
- Null text is treated as an empty string, and texts are never truncated.
- Columns that an operator does not reference are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
