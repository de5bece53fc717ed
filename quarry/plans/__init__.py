"""Named jobs over the project's tables.

Every job has the signature ``job(spark, data_dir) -> DataFrame``; ``data_dir`` holds
one ``<table>.parquet`` per input table.  Jobs that stage files or keep state write
below the session's shared folder (see :mod:`quarry.sources.storage`).
"""
