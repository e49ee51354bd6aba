"""chargeflow: Spark jobs that turn charge-point message logs into charging-session records.

The package is organised the way the data flows:

* ``sources``   reading the raw CSV exports and stored tables, and writing tables;
* ``functions`` column expressions shared by every job (time parsing, rounding, JSON keys);
* ``operators`` DataFrame -> DataFrame building blocks (decoding, state runs, joins, intervals);
* ``plans``     the batch jobs and reports, each a function of a SparkSession and locations;
* ``streaming`` Structured Streaming versions of the jobs that must run on a live log.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
