"""The named jobs and reports, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds the feed's tables as ``<name>.parquet``.  Run settings
(the staging layout, the run date, the run start) default to those of the
staged backlog the tables describe and can be passed explicitly.
"""
