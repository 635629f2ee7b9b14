"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function over DataFrames, and a thin
function of ``(spark, tables_dir)`` that applies it to a whole table. Nothing
outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each job, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
