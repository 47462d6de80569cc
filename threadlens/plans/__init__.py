"""Named jobs. Each is a function ``(spark, data_dir) -> DataFrame`` over the forum tables in
``data_dir`` (``<data_dir>/<table>.parquet``). Jobs that write files put them in a fresh folder
below the session's ``spark.checkpoint.dir`` and return what they wrote, read back."""
