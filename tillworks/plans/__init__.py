"""Batch jobs. Each takes a Spark session and the input table directory and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a matching `_sql` module with equivalent SQL queries.
"""
