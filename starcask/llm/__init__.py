"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns overwrite
input columns of the same name and pass all other columns through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
