"""cabgrid: taxi-trip ingestion, layout and analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - reading the trip tables, the zone dimension, raw landed CSV lines and fetched JSON documents
* ``functions`` - column expressions (zone labels, strict text-to-type checks, base codes, path helpers)
* ``operators`` - reusable DataFrame transformations (dimension joins, data-quality tests, unions)
* ``sinks``     - table and file writers (partitioned / clustered layouts, managed tables, monthly lake folders)
* ``streaming`` - exactly-once file ingestion and per-file merges with Structured Streaming
* ``plans``     - the named analytic and ingestion jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
