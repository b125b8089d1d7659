"""Operators that clean, deduplicate, score and pack a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. For every operator:

- Texts are processed in full, regardless of length.
- Other columns are never read or modified, regardless of their names. Functions that return
  documents pass them through, and reports omit them.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles nulls, empty texts, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need only libraries like numpy and pyarrow, not Crosswake.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
