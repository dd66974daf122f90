"""Named jobs over a folder of input tables.

Each public function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (one ``NAME.parquet`` per table) and returns the job's result as a
lazy DataFrame.  Functions named ``write_*`` or ``run_*`` also persist their
result to a table folder given by the caller.
"""
