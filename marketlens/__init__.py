"""marketlens: commerce and change-data analytics on Spark.

The package turns the raw tables of an online marketplace (merchants, buyers,
products, orders, order lines, stock, site behaviour), its database change
feed and its flat event stream into sales, merchant and inventory KPIs, a
queryable event log, and live per-batch and per-window metrics.

Layout:

* ``sources``   - declared table schemas and batch/stream readers.
* ``functions`` - column expressions (wire decimals, money rounding, topics).
* ``operators`` - pure ``DataFrame -> DataFrame`` operators, one module per
  domain.
* ``plans``     - runnable reports and batch jobs taking ``(spark, root)``,
  with the DuckDB SQL that states what each report returns.
* ``streaming`` - Structured Streaming jobs built on the operators.
"""

__version__ = "0.1.0"
