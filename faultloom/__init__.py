"""Defect prediction for wide, sparse and imbalanced factory sensor data, on Apache Spark.

``plans`` and ``streaming`` hold the runnable jobs. They are assembled from ``operators``
(DataFrame in, DataFrame out), ``functions`` (column expressions) and ``sources`` (input and output).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
