"""cyclestar: a Spark-native bike-share warehouse.

Typed ingestion of landing CSV lines, null and duplicate cleaning, key and
length checks, schema-merging table publishing, a star schema (facts,
dimensions and a calendar), analytics over it, streaming ingestion and a few
learned models, all written as DataFrame jobs that Spark plans and
distributes.
"""

__version__ = "0.1.0"
