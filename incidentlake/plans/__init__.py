"""Named jobs.  Each public job takes ``(spark, root)``, reads the raw tables
under ``root`` and returns a lazy DataFrame; the ``*_from`` variants take
DataFrames so jobs compose without re-reading."""
