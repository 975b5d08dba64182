"""meteoflow: weather-observation ingestion and maintenance as Spark jobs.

The library turns a configured place list and the weather API's replies into
typed observations, frames them as Avro messages for a topic, streams the topic
into a raw Parquet table and compacts that table into a date-partitioned one.
Around that core it offers quality checks and analytics over the stored
observations.  Every step is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function that works the same on batch and streaming frames; importing a module
starts no session and does no I/O.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's Python steps (Arrow UDFs) to executors by value, so
# workers run them without the package being installed on every node.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
