"""Binary outcome prediction on Spark for passengers who travel in overlapping groups.

``plans`` and ``streaming`` contain the runnable jobs. They are composed from ``sources`` (reading and
writing), ``functions`` (column expressions), ``operators`` (DataFrame transformations) and
``learning`` (model fitting).
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
