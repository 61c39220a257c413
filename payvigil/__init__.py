"""payvigil: payment fraud scoring, review and monitoring as Spark jobs.

The library is a set of lazy DataFrame -> DataFrame operators (``operators``),
column expressions (``functions``), typed sources and stored tables
(``sources``), composed batch jobs (``plans``) and Structured Streaming jobs
(``streaming``).
"""

__version__ = "0.1.0"
