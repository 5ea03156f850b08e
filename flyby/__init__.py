"""Asteroid close-approach analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from flyby.settings import DateWindow, RiskWeights, Settings

__all__ = ["DateWindow", "RiskWeights", "Settings"]

# Pickle the helpers that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
