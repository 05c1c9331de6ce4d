"""snapfold: Spark-native analytics for periodic snapshot data.

Repeated full-state snapshots of entities (here: property listings scraped
daily) are ingested idempotently into an append-only bronze table, cleaned
and enriched with native column expressions, folded into an incremental
history, published as a star schema with latest-state views, checked for
quality and freshness, and analysed for trends, lifecycles and
point-in-time questions.

Layout:

- ``snapfold.functions``: column expressions (parsing, cleaning, keys).
- ``snapfold.sources``: table readers, the keyword seed, landing CSV parsing
  and sinks.
- ``snapfold.operators``: domain-neutral DataFrame operators (latest per
  key, incremental upserts, calendars, quality checks, sequences, exact
  medians, connected components, grouped least squares).
- ``snapfold.plans``: the listing pipeline and its reports.
- ``snapfold.streaming``: Structured Streaming versions of the loaders.
- ``snapfold.jobs``: one callable per published query, taking
  ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
