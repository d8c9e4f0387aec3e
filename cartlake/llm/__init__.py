"""Prepare text corpora for language model training.

Each operator takes DataFrames with a `text` column, plus an integer `doc_id` for cross-document
operations. `jobs` applies the operators to a corpus folder. Nothing else in cartlake depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle Arrow UDFs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
