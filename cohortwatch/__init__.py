"""Early-warning analytics over yearly student records, built on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and ``ml``
provide DataFrame transformations, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

__version__ = "0.1.0"
