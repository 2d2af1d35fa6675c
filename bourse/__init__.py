"""bourse: equity market data engineering and analytics on Spark DataFrames.

Layout:

- ``sources``   readers of stored tables and decoders of landed exchange payloads
- ``functions`` Column expressions and small calendar generators
- ``operators`` DataFrame-to-DataFrame building blocks (flows, windows, panels,
  indicators, rankings, trades, quality checks)
- ``sinks``     table writes: partition replacement, watermarks, reject tables
- ``plans``     end-to-end jobs, each a function of ``(spark, root, **params)``
- ``streaming`` Structured Streaming versions of the ingest and screen jobs
"""

__version__ = "0.1.0"
