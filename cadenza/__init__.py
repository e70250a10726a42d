"""cadenza: sales and customer analytics for a digital music store, on Spark.

Every analysis is a function that takes a :class:`cadenza.sources.Store` (the
eight store tables as lazy DataFrames) plus its parameters and returns a lazy
DataFrame built from Spark's built-in operators.  Nothing is collected to the
driver; the caller decides whether to show, count or write the result.

Layout:

* ``cadenza.sources``   - declared schemas, loading and checking the store,
                          publishing results atomically, schema changes.
* ``cadenza.functions`` - column expressions shared by the analyses (money,
                          exact means, safe ratios, date windows).
* ``cadenza.operators`` - reusable DataFrame operators (top-k, top per group,
                          shares of a total, basket pair counts).
* ``cadenza.plans``     - the analyses themselves, grouped by subject.
* ``cadenza.streaming`` - Structured Streaming versions of running totals.
* ``cadenza.jobs``      - one ``(spark, path)`` entry point per analysis, using
                          the documented default parameters.
"""

from cadenza.sources.store import Store, load_store

__all__ = ["Store", "load_store"]
