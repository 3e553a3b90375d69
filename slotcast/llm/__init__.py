"""Text preprocessing for language-model training: filtering, deduplication, search and tokenization.

The operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``.
Reused intermediate results are materialized in the cluster's shared folder, so they survive
executor loss. Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import slotcast

# Pickle the few functions that tasks call by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(slotcast)
