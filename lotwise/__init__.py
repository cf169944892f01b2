"""lotwise: parking-lot and sensor event analytics on Spark.

The package turns the raw feeds of a parking operator (gate activity rows,
vehicle change records, device messages and the lookup tables behind them)
into alerts, hourly counts, space states and audit reports.  Every job is a
Spark DataFrame plan, written once and run on either batch tables or
Structured Streaming sources.

Layout:

* ``functions``  column-level codecs: JSON decoding, event time, envelopes,
  wire time formats, topic routing rules.
* ``operators``  reusable DataFrame operators: interval joins, lookups,
  windowed counts, ordered pairing, latest-per-key and hash folding.
* ``sources``    tables, file-backed topics, capture polls with cursors.
* ``sinks``      topic, keyed-table and hash-store writers.
* ``plans``      the jobs themselves, one function per report or feed.
* ``streaming``  the long-running streaming application.
"""

from lotwise.session import build_session, shared_folder, use_utc

__all__ = ["build_session", "shared_folder", "use_utc"]
