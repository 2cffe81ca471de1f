"""tabtext: messy tables with free-text columns, from raw files to a tuned classifier.

The package is a set of DataFrame -> DataFrame operators (``tabtext.operators``),
column expressions (``tabtext.functions``), readers and writers
(``tabtext.sources``), batch jobs (``tabtext.plans``) and Structured Streaming
jobs (``tabtext.streaming``).  Everything runs as Spark SQL expressions or
MLlib stages, so Catalyst plans the work and no row passes through Python
except in the one bounded-memory sketch that says so.
"""

__version__ = "0.1.0"
