"""cardwatch: customer and merchant pattern detection on card-payment feeds, built on Spark.

The payment feed is cut, in feed order, into fixed-size chunks. Three rules run on every
chunk: an upgrade rule for the lowest-weight frequent customers of busy merchants, a rule
for customers making many small payments, and a gender-gap rule for merchants. Detections
go to partitioned CSV files and a relational table with stable ids, in batch or as a
Structured Streaming job.

Subpackages:

* ``sources``   - readers for the feed, the importance edges, chunk files and JDBC state.
* ``sinks``     - CSV and JDBC writers that are safe to rerun.
* ``functions`` - column expressions (cut-offs, ids, time rendering, cent rounding).
* ``operators`` - DataFrame-to-DataFrame building blocks (chunking, statistics, ranking, rules).
* ``plans``     - complete jobs over a folder of tables, one function per job.
* ``streaming`` - the streaming consumer and streaming statistics.
"""

from cardwatch.settings import RuleSettings

__all__ = ["RuleSettings"]
