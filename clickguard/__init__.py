"""Spark jobs that separate automated (mail-scanner) engagement from human engagement.

The package cleans a mailing list's subscriber export and its raw open/click
activity log, builds per-session and per-subscriber timing features, labels a
tiered sample with threshold rules and k-means, trains a random forest and
scores every subscriber with campaign activity. Every step is a DataFrame
transformation so that it runs unchanged from a laptop to a large cluster.

Layout:

- ``sources``   readers and writers: parquet tables, CSV hand-over, saved API pages
- ``functions`` column expressions: payload ids, timestamps, click-to-open rate
- ``operators`` DataFrame operators: cleaning, sessions, features, rules,
  profiling, sampling, clustering, forests and metrics
- ``plans``     end-to-end jobs and the named queries built from the operators
- ``streaming`` Structured Streaming versions of cleaning, features and ingest
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
