"""Spark pipelines that turn raw futures and stock exchange files into bars, stores and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
