"""Row-level SQL expression builders.

Each function takes and returns Spark SQL expression strings. Strings need no active SparkSession,
so metrics and lenses can be declared as plain data. They use only built-in Spark functions, so
executors never start Python workers.
"""
