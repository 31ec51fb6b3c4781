"""Volatility analytics for cryptocurrency markets on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` the table readers and
writers, and ``plans`` and ``streaming`` the jobs that compose them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
