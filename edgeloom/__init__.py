"""edgeloom: incremental identity-feed processing on Apache Spark.

Staged tab-separated feed files link devices, individuals and households.
edgeloom turns their lines into deduplicated, typed individual-to-device
edges, appends them to a date- and type-partitioned CSV store, and keeps an
append-only audit ledger of every file it reads, so finished files are
skipped and failed ones retried.  Every step is a DataFrame transformation
that Catalyst plans; no Python UDF sits on the edge path.

Layout:

* ``edgeloom.functions`` - Column expressions: key tokens, feed dates and
  the identifier rules that type an edge.
* ``edgeloom.sources`` - readers and writers: tables, staged lines, the
  staging manifest and the edge store.
* ``edgeloom.operators`` - DataFrame -> DataFrame building blocks: edge
  build, hashing and output spreading, connected components, sketches.
* ``edgeloom.plans`` - the named jobs and reports built from them, each a
  function of ``(spark, tables_dir)``.
* ``edgeloom.streaming`` - Structured Streaming variants of the ingest and
  of the ledger and delivery monitors.
"""

__version__ = "0.1.0"
