"""Job and report entry points. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the inputs as `<name>.parquet`. Reports also accept a warehouse directory
instead. Jobs write any output to a new directory under `spark.checkpoint.dir`; the CLI and the
functions in `fieldhouse.plans` take explicit locations.
"""
