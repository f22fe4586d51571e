"""Spark jobs that turn periodically filed power-sector records into clean, linked tables.

Functions serialized into Python tasks (pandas UDFs, `applyInPandas` kernels)
are pickled by value, so executors need only PySpark, NumPy and pandas, not
an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
