"""haneul: weather-station observations from raw reports to analytics tables, on Spark.

Sub-packages:

* ``sources``   - reading the observation tables, delivered CSV lines, fetched reports, and
                  writing tables and CSV folders.
* ``functions`` - column expressions shared by the jobs (validity rules, period keys, tokenisers,
                  great-circle distance, rounding).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: climate statistics, marine
                  summaries, data-quality checks, geography, models.
* ``plans``     - end-to-end jobs that read a data folder and return a result, saving tables
                  where the job requires it.
* ``streaming`` - incremental ingest and continuously maintained marine results.
"""

__version__ = "0.1.0"
