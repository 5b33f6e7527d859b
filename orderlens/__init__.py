"""orderlens: procurement-order anomaly analytics on Apache Spark.

Reads purchase-order lines, cleans them, derives per-line history features with
window functions, scores every line with deterministic rules and statistical
detectors, and fuses the scores into one verdict per line.
"""

import sys

from pyspark import cloudpickle

from orderlens.config import Settings

# Functions that run inside Python workers (grouped maps, Arrow batch scorers) are shipped
# by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
