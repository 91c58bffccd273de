"""Spark jobs for weakness catalogs, code analysis and the platform that runs them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
