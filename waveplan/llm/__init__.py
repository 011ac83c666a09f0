"""Text corpus preparation for language-model training: cleaning, deduplication, mixing, packing and search.

Nothing else in the library imports this package. Its task functions are pickled by value for the executors, so the
library only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
