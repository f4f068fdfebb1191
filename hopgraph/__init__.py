"""hopgraph: breadth-first traversals, wiki link graphs and the table work around them, on Spark.

Every operator takes and returns DataFrames; planning, shuffles and recovery are Spark's.
The caller owns the SparkSession.
"""

import sys

from pyspark import cloudpickle

# Functions of this package are shipped to Python workers by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "queries", "sources", "streaming"]
