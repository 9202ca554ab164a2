"""Operators that turn a table of raw documents into training data for language models.

URL filters take pages as input. All other operators take a DataFrame with ``doc_id`` and ``text``
columns and process the full text. Unless documented otherwise, edge cases are handled as follows:

* Null text is treated as an empty string. Text can be any length that fits in a task's memory.
* Every input row is processed, including duplicate rows and rows with a null or duplicate
  ``doc_id``. When IDs are compared, nulls sort last.
* Extra columns are ignored or passed through unchanged, regardless of their names and values.
* Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
