"""Table and property-graph analytics on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from edgeloom.graph import Graph
from edgeloom.runtime.snapshots import NotConverged

# Pickle by value so the few functions that run in Python workers are serialized with
# their tasks and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Graph", "NotConverged"]
