"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator with a general interface: it takes DataFrames
and column names and returns DataFrames.  ``queries`` applies the operators to
the landed tables.  Nothing outside this package imports it.

Shared rules: a NULL text is an empty text, extra columns are ignored or
passed through, an empty table gives an empty result with the same columns,
and repeated rows are each answered.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job that uses them,
# so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
