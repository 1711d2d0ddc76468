"""Preparation of text corpora for language-model training.

Each module is one operator: it takes DataFrames with the columns of ``documents``,
``embeddings`` or ``conversations`` and returns DataFrames. The functions taking
``(spark, base)`` apply an operator to a whole table of the folder ``base``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
