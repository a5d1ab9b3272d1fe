"""Complete jobs.

Each job takes a Spark session and the folder that holds the input tables
(``order_headers``, ``order_lines``, ``order_files`` as Parquet) and returns a
lazy DataFrame. Jobs that must leave a table behind write it under the shared
folder named by ``spark.checkpoint.dir`` before returning it.

Several modules also define ``*_SQL`` constants: the same result written as
plain SQL over views named after the input tables. They state what each job
returns in a second, independent form, and the test suite compares the two.
"""
