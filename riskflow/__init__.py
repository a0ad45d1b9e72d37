"""riskflow: company risk-event ingest and scoring as Spark DataFrame jobs.

The package turns raw company risk-event feeds (a paged JSON feed with
snapshot fallback, plus CSV drop files) into validated, deduplicated and
scored events, company risk profiles and the reports and lookups built on
them.  Every step is a DataFrame transformation that Spark partitions and
shuffles; nothing is collected to the driver.

Layout:
  functions/  column expressions that standardise raw text values
  sources/    readers for the landed feed pages, snapshots and CSV lines
  operators/  DataFrame -> DataFrame building blocks (validate, dedup, score, ...)
  plans/      end-to-end jobs, one function per published query
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["rules"]
