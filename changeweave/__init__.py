"""changeweave: keyed event logs and changelog tables as Spark DataFrame jobs.

The library decodes JSON event logs, turns changelogs into current-state
tables and change feeds, joins orders to the customer profile that was
current when each order happened, looks items up in a catalogue, and runs
the maintenance and reporting jobs around such logs (compaction, retention,
lag, partition health, hot keys), in batch and as Structured Streaming
queries.

Sub-packages:

* ``sources``   -- the log envelope, readers and writers of logs and tables
* ``functions`` -- column expressions: strict JSON field decoding, text rendering,
  name normalization
* ``operators`` -- reusable DataFrame -> DataFrame operators (decode, snapshots,
  skew-safe keyed scans, as-of and lookup joins, maintenance)
* ``plans``     -- the named jobs over a folder of log tables
* ``streaming`` -- the continuous forms of those jobs
"""
