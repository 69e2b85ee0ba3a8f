"""tillstream: Spark jobs that turn point-of-sale and payment documents into typed tables.

Sub-packages: ``sources`` (lake, mailbox and table readers, sinks), ``functions`` (column-level
cleaning, workbook and HTML helpers), ``operators`` (parsers and routing), ``plans`` (batch jobs and
analytics) and ``streaming`` (incremental jobs on Structured Streaming).
"""

__version__ = "0.1.0"
