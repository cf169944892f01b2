"""The jobs.

Each module holds pure plans over DataFrames plus one function per job that
takes ``(spark, base_dir)``, reads the tables under ``base_dir`` and returns
the job's result as a lazy DataFrame.  Where a job's result can be stated in
SQL, the statement sits beside the job as a ``*_SQL`` constant; tests run it
in DuckDB over the same tables and compare.
"""
