"""cartwright: an online shop's daily ingest and reporting, as Spark DataFrame jobs.

The package turns the shop API's catalog, customer and cart records into cleaned, typed and
validated tables and reports on them. Every function takes and returns DataFrames (or writes
with Spark), so the same code runs on a laptop and on a cluster.

Layout:
    functions/  column expressions shared by many jobs (exact rounding, cart days, labels)
    sources/    readers and writers: raw tables, JSON payloads, staged CSV, publishing
    operators/  reusable DataFrame operators: flattening, cleaning, typed loading, merging,
                global ranking, graph components, basket mining, sketches
    plans/      the reports and pipeline stages, one function per report
    streaming/  Structured Streaming versions of the cart and payload feeds
    jobs        one entry per report or stage, taking (spark, data_dir)
"""

__version__ = "0.1.0"
