"""tollwatch: call detail record (CDR) ingest, fraud rules and reporting on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions that serve batch
jobs and Structured Streaming alike:

* ``tollwatch.sources``   read raw call files, topic records and stored tables
* ``tollwatch.functions`` column expressions: lenient numbers, ISO times, day names
* ``tollwatch.operators`` cleaning, windowed fraud rules, upserts, reports
* ``tollwatch.sinks``     topic encoders, the daily archive and keyed tables
* ``tollwatch.streaming`` restartable streaming jobs built from the same operators
* ``tollwatch.plans``     named end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
