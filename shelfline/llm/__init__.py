"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archives.

The text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and return
every input row with result columns added. They handle edge cases consistently:

* Null text is treated as empty. Texts are never truncated, whatever their length.
* A row with a null id is not compared with other rows. It is still scored, counted and encoded.
* Rows that share an id are distinguished by their text; duplicate rows get identical results.
* Other columns pass through, nulls included, unless a result column of that name replaces them.
* Empty input produces empty output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
