"""Named queries over a directory of the standard tables.

Each is a function ``query(spark, tables)`` that returns a DataFrame. It only selects the input tables and
passes them to the library, whose functions accept any DataFrames and paths. A query that writes data uses
a new directory under ``spark.checkpoint.dir``, unless it is given an ``output`` directory. When rerun with
the same ``output``, a stream resumes where it stopped and a batch job overwrites its previous output.
"""
