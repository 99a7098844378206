"""Training data preparation for language models: filtering, deduplication, scoring, mixing, sharding and packing.

Document operators read the `doc_id` and `text` columns and treat null text as an empty string. Words are delimited by
ASCII whitespace. Other columns never affect the result, regardless of their names. A column added by an operator
replaces any input column with the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
