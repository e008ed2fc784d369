"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the order tables as
``<name>.parquet``.  Every job reads only the tables it needs and returns
the final result of its operator over them; the streaming forms of the same
operators are in :mod:`plateflow.streaming`.  Where a job's result can be
stated independently, the module defines it as DuckDB SQL over the same
tables in a constant named after the job (``<JOB>_SQL``).
"""
