"""skysentry: crawler detection over web access logs, written as Spark jobs.

The package turns raw collector messages (fields joined by ``#CS#``) into
filtered, masked and structured requests, computes daily behaviour features per
client IP, scores them against configurable flows and maintains an expiring
blacklist.  Every job is a lazy ``DataFrame -> DataFrame`` function so that
batch and streaming plans share the same logic.

Layout:

* ``sources``   - reading the log, the rule tables and the blacklist archive.
* ``functions`` - column expressions (field access, regex rules, masking,
  decoding, payload parsing) that stay inside the JVM.
* ``operators`` - the jobs: filtering, masking, extraction, features, scoring,
  blacklist maintenance, monitoring and analytics.
* ``sinks``     - hourly Parquet archives and the keyed live store.
* ``streaming`` - Structured Streaming versions of the preprocessing,
  monitoring and detection jobs.
* ``plans``     - named end-to-end queries taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
