"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
preserve all input rows and append their output columns, overwriting any with the same name.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task, so executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
