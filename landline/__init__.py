"""landline: land files, load them incrementally, shape them into typed tables and report on them.

Everything runs as Spark DataFrame plans. The package is organised by role:

* ``sources``   -- readers and writers for landed CSV lines, landed JSON documents and staged files
* ``functions`` -- column expressions (risk bands, masks, JSON field extraction, CSV field checks)
* ``operators`` -- reusable DataFrame operators (latest row per key, top-k with ties, upsert, string lists)
* ``plans``     -- the bank, chess, person and staged-customer jobs built from the above
* ``streaming`` -- Structured Streaming runners for incremental loads with checkpoints
"""

__version__ = "0.1.0"
