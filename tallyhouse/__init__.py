"""Spark jobs for payment order intake, idempotency and reconciliation."""

import sys

from pyspark import cloudpickle

# Pickle the package by value so its code ships with each task and only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
