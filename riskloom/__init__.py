"""riskloom: company and supplier risk analytics as Spark DataFrame jobs.

The library turns financial statements, daily prices, news and filings text,
supplier links, predictions, request logs and real-time message streams into
features, risk scores, model evaluations, quality checks and analytic tables.

Layout:

* ``riskloom.sources``   readers for the domain tables, stream sources and
  vendor JSON payload parsers.
* ``riskloom.functions`` Column builders (guarded ratios, lexicon scores,
  safe number parsing, scoring curves).
* ``riskloom.operators`` reusable DataFrame operators (latest-wins versions,
  as-of lookups, global cumulative ranks, binary-classifier metrics,
  rolling windows and sessions).
* ``riskloom.plans``     the batch jobs and analytic queries, one function per
  job taking ``(spark, base_dir, **params)`` and returning a DataFrame.
* ``riskloom.streaming`` Structured Streaming jobs over the message streams.
"""

__all__ = ["session"]
