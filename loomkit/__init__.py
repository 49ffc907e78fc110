"""loomkit: data-modelling and product-analytics patterns as Spark jobs.

The package turns the classic warehouse patterns -- cumulative dimensions,
type-2 history, property graphs, date lists and activity bitmaps, reduced
array facts, growth accounting, funnels, rolling windows, star joins and
watermarked streaming windows -- into parameterised ``DataFrame -> DataFrame``
functions that run on any Spark cluster.

Layout:

* ``loomkit.functions``  column expressions (tiers, bitmaps, IPs, hashing)
* ``loomkit.operators``  DataFrame operators (dimensions, facts, graphs, ...)
* ``loomkit.sources``    readers, writers, table layouts, upserts, JDBC
* ``loomkit.streaming``  Structured Streaming decoders, windows and sinks
* ``loomkit.plans``      end-to-end jobs over the warehouse tables
"""

__version__ = "0.1.0"
