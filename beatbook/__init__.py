"""beatbook: a police-incident warehouse built from Spark DataFrame operators.

The package turns landed incident feeds (paged JSON, JSON lines, Parquet) into
a tested star schema: a typed staging relation, calendar, location and offense
dimensions with hashed keys, an incrementally maintained incident fact, a
type-2 history of offense categories, data-quality checks that gate
publication, and analytical reports over the result.

Sub-packages:

* ``functions`` - column expressions (cleaning, safe casts, hashed keys).
* ``sources``   - readers and writers: feed state, paged API, JSON lines,
  Parquet export and by-name loads, tolerant loads, table catalog helpers.
* ``operators`` - generic table operators: dimensions, checks, incremental
  maintenance, slowly changing dimensions, analytics.
* ``plans``     - the incident warehouse composed from the operators, one
  function per report or job, each taking ``(spark, data_dir)``.
* ``streaming`` - the same jobs driven by Structured Streaming.
"""

__version__ = "0.1.0"
