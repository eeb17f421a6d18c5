"""Readers and sinks.

* ``tables``   -- stored Parquet tables and the ward-map seed.
* ``records``  -- the endpoint's JSON records: scan, quarantine, key drift.
* ``csv_lines``-- bulk CSV export lines: tolerant scan and rejects.
* ``landing``  -- landing batches as Parquet, appending by name, batch manifests.
"""
