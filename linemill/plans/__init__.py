"""One function per job, each ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
"""
