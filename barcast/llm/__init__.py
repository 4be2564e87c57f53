"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Package-wide conventions:

- Null text is treated as an empty string, and text is never truncated.
- Per-document results have one row per input row, including duplicate rows and null ids.
- Other columns are never read unless an operator explicitly references them. Reports drop them and
  filters pass them through unchanged, so they cannot cause column name collisions.
- An empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
