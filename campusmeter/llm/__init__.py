"""Text corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so the library does not need to be installed on executors.
# Broadcast variables use standard pickle, so they must not contain any of the library's classes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
