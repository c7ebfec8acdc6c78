"""Text corpus preprocessing for language-model training: scanning, filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* reports have one row per input row, so duplicate rows and null `doc_id` values are preserved;
* filters and rewrites preserve the input columns, regardless of their names;
* empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
