"""Shipment delay-risk scoring and validation on Spark.

The package turns raw weather-service responses and landed shipment records
into a scored fact table, publishes it, and measures how well the score tracks
real delays.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst can prune, push down and pipeline the
whole plan; the few steps that need a result on the driver only ever pull
aggregates of a bounded size.

Sub-packages:

* ``functions`` -- column expressions (scores, buckets, rounding, zone-free time).
* ``sources``   -- table readers, CSV/Parquet/JDBC sinks, versioned datasets,
  warehouses and the weather-service client.
* ``operators`` -- the transformations: weather flattening, shipment cleaning,
  the fact build, validation statistics, models and data-quality reports.
* ``plans``     -- runnable jobs that read the raw tables from a folder and
  chain the operators; the daily refresh and incremental maintenance.
* ``streaming`` -- Structured Streaming versions of ingestion and scoring.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run on executors (pandas helpers inside
# mapInPandas/applyInPandas) are shipped by value, so executors need neither
# the package installed nor the driver's working directory on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
