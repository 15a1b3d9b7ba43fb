"""Operators that prepare a text corpus for training a language model.

All operators read documents from the ``doc_id`` (integer) and ``text`` columns and handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Every input row gets a result, even if its id is null or duplicated. Rows with the same id and text
  count as a single document; rows that share only the id are separate documents.
- Other columns are never read. An operator that adds a column replaces any existing column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
