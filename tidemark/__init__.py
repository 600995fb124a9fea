"""tidemark: Spark-native backtesting, model evaluation and dataset analytics.

The package is a library of DataFrame-to-DataFrame functions:

* ``sources``   - declared schemas, table readers and writers (CSV, JSON, parquet).
* ``functions`` - column expressions (symbols, rounding, floor division, paths, boxes).
* ``operators`` - relational building blocks: clean bars, universes, indicators,
  signals, the trade ledger, valuation, performance, detection scoring,
  experiment analytics and tabular learning.
* ``plans``     - end-to-end jobs that read a folder of source tables and return
  the published result as a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest and monitoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

try:
    # Ship the package's functions to Python workers with the task itself, so
    # executors need no separate install of this library.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
