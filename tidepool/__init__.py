"""tidepool: stream and table analytics on Spark.

Composable DataFrame operators for the jobs an event pipeline runs every day:
decoding sensor messages from a topic, sessionizing readings, counting words,
keeping running totals, count windows, tumbling windows in arrival or event
time, watermark-based late-row handling, and idempotent search documents.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
scan and plans partial aggregation.  Jobs that must keep state across
micro-batches live in :mod:`tidepool.streaming`.

Layout:

* :mod:`tidepool.functions` -- column expressions (parsing, tokens, rendering, time).
* :mod:`tidepool.sources`   -- table, topic and log-directory readers and decoders.
* :mod:`tidepool.operators` -- sessions, bucketed scans, windows, count windows,
  lateness, connected components, heavy hitters, index merge.
* :mod:`tidepool.sinks`     -- line, versioned-upsert and bulk-index writers.
* :mod:`tidepool.plans`     -- ready-made queries over the landed tables.
* :mod:`tidepool.streaming` -- Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
