"""End-to-end jobs over a folder of input tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds the
input Parquet tables, and returns a DataFrame.  Jobs that store tables
write below the session's shared folder (``spark.checkpoint.dir``).
"""
