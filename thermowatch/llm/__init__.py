"""Operators that prepare text and embedding corpora for model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
:mod:`thermowatch.llm.jobs` applies them to a folder of tables.  Nothing else
in the package imports this one.

Functions that run inside Spark's Python workers are shipped by value, so the
workers need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
