"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

The operators take a table of *documents* with the columns ``doc_id`` and ``text``, and share these
conventions:

- Null text is treated as empty, and text is never truncated.
- Ids may be duplicated or null. Null ids sort last.
- An operator that adds columns overwrites input columns of the same name and keeps all others.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir`` and survive executor loss.
- Operators that aggregate over the whole corpus scan it repeatedly, so pass a materialized table.

Nothing else in Starforge imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
