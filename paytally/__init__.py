"""Order-to-payment reconciliation on Spark.

Modules contain two kinds of functions: DataFrame transformations, and named queries with the
signature ``(spark, root)`` that apply them to the landed tables under ``root``.
"""

__version__ = "0.1.0"
