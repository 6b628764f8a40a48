"""sqlferry: run stored SQL files with Spark and land their results as CSV datasets.

The package re-expresses a stored-query load job as distributed DataFrame work:

* ``functions``  -- column expressions shared by many jobs (dataset references,
  upload key parsing, UTF-8 checks, type inference rules, text rendering).
* ``sources``    -- readers: lake tables, dataset folders, exported result CSV,
  warehouse tables over JDBC.
* ``operators``  -- DataFrame-in / DataFrame-out building blocks.
* ``plans``      -- runnable jobs that take ``(spark, tables_dir)`` and return a
  DataFrame; the stored-query pipeline itself lives here.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python workers may not be able to import this package (it is not installed on
# every executor); its functions used inside UDFs are therefore shipped by value
# with the tasks instead of by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
