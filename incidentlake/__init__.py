"""Incident analytics on Spark.

Turns raw police workbooks, open-data records, the capital city's report feed and
reference tables (population, boundaries, settlements, terms and targets,
holidays) into one conformed incident table, entity-by-month and entity-by-year
panels with per-capita rates and lag/rolling features, and the reports, models
and forecasts built on them.

Everything is a lazy DataFrame transformation; nothing collects fact rows to the
driver.  Sub-packages:

* ``sources``   - table scans, workbook cell grids, stored catalog pages, sinks
* ``functions`` - Column expressions (text, codes, dates, numbers)
* ``operators`` - DataFrame -> DataFrame building blocks (conform, panel,
  windows, reports, statistics, models, clustering, time series)
* ``plans``     - the named jobs, each a function of ``(spark, root)``
* ``streaming`` - Structured Streaming and incremental ingestion jobs
"""

__version__ = "0.1.0"
