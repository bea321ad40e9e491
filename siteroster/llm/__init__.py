"""Text preparation for language model training: scoring, deduplication, mixing and packing.

Unless documented otherwise, an operator reads ``doc_id`` and ``text`` and returns a result for
every input row, including duplicates and rows with a null id. Null text is treated as empty, text
is never truncated, and empty input produces empty output. Other columns are ignored regardless of
name; those listed in ``carry`` are passed through unless an output column has the same name.
"""

import sys

from pyspark import cloudpickle

from siteroster.functions import pieces

# Pickle executor-side code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(pieces)
