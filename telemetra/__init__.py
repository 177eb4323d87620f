"""Fleet telemetry analytics on Spark.

GPS pings of delivery vehicles arrive as JSON messages on a topic.  This
package parses and validates them, enriches them with a delay flag and an
arrival estimate, and computes fleet, vehicle, status, safety, spatial and
time-based metrics over whole tables, per micro-batch, over a stored
tracking history and over the live view of the enriched topic.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans it and the same code serves batch
tables and Structured Streaming jobs.
"""

__version__ = "0.1.0"
