"""Operators that turn a web crawl into training data for language models.

They filter, deduplicate, mix and pack documents. The rest of the library does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
