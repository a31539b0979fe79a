"""Corpus preparation for language model training: extract, filter, deduplicate, mix and encode.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They all handle edge
cases as follows, and each documents any additional rules:

- Null text is treated as empty. Text is never truncated.
- Documents are keyed by id and text, so rows with the same id but different text are distinct.
- When only one of several documents is kept, the smallest id is chosen, with nulls sorted last.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Operators that return documents pass them through unchanged, and
  operators that return a report drop them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
