"""Operators for preparing LLM training data from a web crawl.

Nothing else in the library depends on this package. The package's ``README.md`` lists the
operators, and ``queries`` applies each one to the tables in an input directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
