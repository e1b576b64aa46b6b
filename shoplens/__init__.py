"""shoplens: retail and online-sales analytics as Spark DataFrame jobs.

Every job is a plain function over DataFrames (or a session and a table folder) that
builds a lazy Catalyst plan from built-in Spark expressions.  Sub-packages:

* ``sources``   -- declared-schema readers, landed-file readers and writers.
* ``functions`` -- reusable column expressions (category keys, month ordinals,
  text-number parsing, seeded uniform draws, money formatting).
* ``operators`` -- generic DataFrame -> DataFrame building blocks (newest version per key,
  forward fill, resampling, exact statistics, allocation, seeded sampling).
* ``plans``     -- the named jobs, each taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs with restart-safe, idempotent sinks.
"""

__version__ = "0.1.0"
