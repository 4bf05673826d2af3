"""Jobs over a folder of raw tables: each reads what it needs and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds the raw tables as
``<root>/<name>.parquet``. Jobs that store tables write below the shared
checkpoint folder of the session (see :mod:`clickrec.session`).
"""
