"""Operators that turn web pages, documents and dialogues into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
