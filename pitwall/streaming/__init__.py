"""Structured Streaming jobs that update tables incrementally.

Each job has a ``start_*`` function that takes a streaming DataFrame and an output directory, a ``read_*``
function for the stored result, and a ``stream_*`` function that takes ``(spark, data_dir)``, processes all
available data and returns the result. A job restarted with the same output directory resumes where it stopped.

Hosts send rows days late and none may be dropped, so the jobs use no watermarks and keep nothing in the state
store, where it could never be evicted. State is instead stored in tables partitioned by key bucket
(``sources.buckets``). A batch reads only the buckets it touches and the matching key ranges of the lookup tables
(``sources.lookups``), so its cost does not depend on how long the job has run. A backfill processes its buckets
one page at a time (``sources.pages``).
"""
