"""Operators that prepare a text corpus for language-model training.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Each operator documents how it handles
nulls, empty texts and duplicate rows. Other columns never affect an operator, regardless of their names; where they are
passed through, an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
