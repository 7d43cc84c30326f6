"""Structured Streaming jobs.

Each `start_*` function takes a feed, its target tables and a `progress` directory for checkpoints,
and returns the running query. If `every` is set, the job triggers at that interval until stopped.
Otherwise it processes all available input and terminates. A job restarted with the same directory
resumes from its checkpoint: batch boundaries, failures and restarts do not affect the results.

No job uses a watermark. Readings can arrive hours late and some sensor clocks are off by years, so
a watermark would drop valid rows. State is instead a few rows per sensor, or the stored table.
"""
