"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as empty, and rows with a null ``doc_id`` are dropped;
* duplicate input rows produce duplicate output rows;
* other columns may have any name, and do not affect the result;
* empty input produces an empty result with the same output schema;
* each text is processed in full, so task memory scales with the longest text, not the corpus size.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
