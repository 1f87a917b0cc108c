"""Operators that prepare text for training language models.

Their functions travel to the executors by value, so a cluster needs the
libraries they use but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
