"""Operators that turn a web corpus into training data for language models.

Every operator takes DataFrames and reads only the columns listed in its docstring, so extra
columns have no effect, regardless of their names. The rest of tillcast does not use this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
