"""Named jobs. Each is a function ``(spark, data_dir, **parameters) -> DataFrame`` over the tables
of ``data_dir``; where SQL states the same result, a ``*_SQL`` constant beside the job holds it."""
