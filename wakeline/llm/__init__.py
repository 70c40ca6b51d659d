"""Operators that turn a raw text corpus into training data for a language model.

All operators take a DataFrame with ``doc_id`` (integer) and ``text`` columns and follow these conventions:

- Null text is treated as empty. Text is never truncated, regardless of length.
- When text is decoded in Python, invalid UTF-8 bytes become replacement characters.
- When selecting the smallest ``doc_id``, nulls sort last and a hash of the text breaks ties.
- Extra columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
