"""changelake: change-data-capture analytics on Spark.

Decode database change events (envelope or flat JSON messages) into typed
change rows, derive current state and history, compute daily order
statistics and data-quality reports, and keep the resulting lake tables
compact and monitored.  Everything is expressed as DataFrame and Structured
Streaming operations so that Catalyst plans the work.
"""

__version__ = "0.1.0"
