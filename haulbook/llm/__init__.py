"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

The rest of the library does not depend on this package. All operators share these conventions:

* A document is a row with ``doc_id`` and ``text``. Null text is treated as empty.
* IDs may be null or duplicated. Each row is a separate document.
* Operators that add columns overwrite those with the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
