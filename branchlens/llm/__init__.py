"""Operators that preprocess a text corpus for language model training.

Every operator takes ``docs``, a DataFrame with ``doc_id`` (long) and ``text`` (string). Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- IDs may be null or duplicated, and each input row produces one output row;
- empty input produces empty output with the usual schema;
- extra columns may have any name. They are ignored or passed through, and result columns overwrite any of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
