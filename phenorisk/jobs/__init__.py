"""Entry points that write data. Each job reads a data directory, updates the store, and returns the resulting rows.

Pass the same ``store_dir`` across runs; without one, a job performs a dry run in a new directory. Jobs are idempotent:
they can be rerun or restarted after a failure without losing or duplicating data. Where a result can be expressed in
SQL, ``sql/<name>.sql`` provides an independent reference implementation that the tests compare against.
"""
