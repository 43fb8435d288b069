"""platestar: a Spark-native warehouse and report engine for dated registration events.

The package reads yearly registration feeds whose layouts drift, cleans and
normalises them, builds a star schema guarded by integrity and reconciliation
gates, and answers market-share, growth, ranking and mix questions over it.
Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans it and executors run it in parallel.

Sub-packages:

* ``functions``  column expressions: label normalisation, date parsing and keys,
  exact percentages.
* ``sources``    reading and conforming the yearly layouts, landing copies,
  warehouse storage, JDBC export.
* ``operators``  cleaning, dimensions and keys, the fact, quality gates, sketches.
* ``plans``      report views, measures, report datasets and the whole load.
* ``streaming``  incremental maintenance of counts from a feed of refreshes.
* ``jobs``       ready-made entry points taking ``(spark, root)``.
"""

__version__ = "0.1.0"
