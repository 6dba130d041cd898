"""Streaming jobs that update stored tables as new files arrive.

Corrections can arrive arbitrarily late, so no job sets a watermark, and without one Spark's state store would
grow without bound. The jobs keep their state in Parquet instead, and every step is idempotent: the result
doesn't depend on how rows are split across files, on arrival order, or on restarts.
"""
