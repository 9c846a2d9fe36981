"""evenhand: measure and reduce group bias in binary decisions on large tables.

The library is organised as Spark jobs:

* ``sources``   - readers, cleaners and writers of the input tables.
* ``functions`` - column expressions (number parsing, binning, encoding).
* ``operators`` - DataFrame -> DataFrame building blocks: profiling, imputing,
  encoding, splitting, classification and fairness metrics, anomaly detectors,
  training and model search.
* ``plans``     - named jobs that compose operators over the stored tables.
* ``streaming`` - Structured Streaming ingestion of the decision feed.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (detector kernels,
# partial sums) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
