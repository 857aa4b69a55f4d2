"""roomsense: room-sensor monitoring on Apache Spark.

Decodes temperature, humidity and energy messages, aligns them into per-room
readings, runs windowed detectors (averages, CUSUM change alerts, occupancy,
spectral anomalies) and keeps a record store with range queries, upserts and
deletes.  Every function takes and returns DataFrames, so the same logic runs
on a laptop and on a cluster, in batch and in Structured Streaming.
"""

__version__ = "0.3.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Code that runs inside Python workers (pandas UDFs, applyInPandas) is shipped
# with each task by value, so executors need PySpark but not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
