"""Prepare text corpora for language model training.

Every operator takes a table of documents with ``doc_id`` and ``text`` columns; some also read ``lang`` or
``source``. Unless an operator documents otherwise, edge cases are handled as follows:

* Null text is treated as empty. A null id, language or source is treated as a regular value.
* Texts are never truncated, regardless of length.
* Reports have one row per input row, including duplicates.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
