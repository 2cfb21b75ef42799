"""tributary: streaming ETL and event-time reporting on Spark DataFrames.

The package is a set of ``DataFrame -> DataFrame`` building blocks plus the
jobs assembled from them:

* ``sources``   read landed topic records, text files, counters and dimensions
* ``functions`` column expressions for JSON fields, lenient times and text
* ``operators`` lateness classification, windows, joins, top-N, routing, UDFs
* ``plans``     the batch jobs: audit report, event cleaning, user table sync,
                text and counter jobs, each a function of ``(spark, root)``
* ``streaming`` the same jobs as Structured Streaming queries
* ``sinks``     file, search-index, key-value, JDBC and per-row writers
"""

__version__ = "0.1.0"
