"""doorcount: door-sensor footfall analytics on Spark.

The package turns raw door crossings, a provider's hourly export and the
provider's JSON envelopes into trusted hourly visit tables, detects and
corrects sensor faults, fits per-door traffic profiles and answers
door-and-date requests in bulk.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own column expressions, so
Catalyst can prune, push down and pipeline the whole chain.

Layout:

* ``sources``   -- table readers with declared schemas, envelope parsing, sinks
* ``functions`` -- column expressions (date parsing, rounding, calendars)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- named jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
