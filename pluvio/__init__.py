"""pluvio: Spark jobs for monthly weather-station files and text streams.

The package turns raw station text lines, station messages from a message log
and free-text socket lines into observation tables, rankings, curated
station-month tables, text reports and word counts.  Every job is a
DataFrame / Spark SQL / Structured Streaming plan, so Catalyst chooses the
physical strategy and the work scales with the cluster.

Layout:

* ``pluvio.functions`` -- column expressions (station-line tokens, word split,
  report formatting, time buckets).
* ``pluvio.sources``   -- table readers, line numbering, message decoding and
  stream sources (file replay, message log, socket).
* ``pluvio.operators`` -- DataFrame -> DataFrame operators (ingest, station
  queries, curation, word counts, sketches, reports).
* ``pluvio.plans``     -- batch jobs that wire sources, operators and sinks.
* ``pluvio.streaming`` -- Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
