"""feedlens: customer-feedback analytics on Spark.

Raw feedback exports (CSV, JSON lines, tweets, marketplace reviews) are
ingested into one canonical schema, masked for personal data, cleaned and
de-duplicated, scored for sentiment, categorised and grouped into complaint
topics; on top of the stored tables the library computes satisfaction KPIs,
trends, segment tables, robust complaint-volume anomalies, recurring phrases
and a written summary.

Every operator is a function from DataFrames to a DataFrame built with the
DataFrame / SQL API, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles; Python runs inside tasks only where no
built-in expression exists (model feature vectors, per-partition phrase
counting, streaming state).

Sub-packages:

* ``feedlens.sources``   - readers for stored tables and landed exports
* ``feedlens.functions`` - Column-level functions (masking, cleaning, labels)
* ``feedlens.operators`` - relational and analytical operators
* ``feedlens.plans``     - multi-step batch jobs (store, analysis, full run)
* ``feedlens.streaming`` - Structured Streaming jobs over landed lines
* ``feedlens.jobs``      - one function per named query, ``(spark, base)``
"""

__version__ = "0.1.0"
