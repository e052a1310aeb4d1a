"""tillstat: retail point-of-sale analytics on Apache Spark.

The library reads receipt lines of a convenience-store chain (as typed
Parquet tables or as the raw comma-separated feed the tills deliver),
validates and ingests them, and computes sales analyses as plain
``DataFrame -> DataFrame`` functions built from Spark SQL expressions.

Subpackages:

* ``tillstat.functions`` - column expressions (dates, store names, text layouts)
* ``tillstat.operators`` - reusable filters, aggregates, windows and sketches
* ``tillstat.sources``   - table readers, the till-feed parser and report sinks
* ``tillstat.plans``     - the analyses and whole report jobs
* ``tillstat.streaming`` - Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
