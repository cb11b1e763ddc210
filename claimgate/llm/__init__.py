"""Operators that turn a text corpus into training data for language models.

Documents are rows with a `doc_id` (bigint) and a `text`; some operators also read `lang` and `source`. Unless an
operator documents otherwise:

- Null text is treated as an empty string, and words are delimited by ASCII whitespace.
- Texts are never truncated, regardless of length.
- Ties are broken by the lowest `doc_id`, with nulls last.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. When they are passed through, a result column overwrites one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need NumPy, PyArrow, xxhash and tokenizers, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
