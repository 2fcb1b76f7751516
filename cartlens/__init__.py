"""cartlens: retail analytics on Spark.

Market-basket analysis (baskets, frequent itemsets, association rules and their measures)
and customer-value analysis (cleaning, spend summaries, retention, lifetime value) written
as Spark DataFrame jobs that take table folders and return DataFrames.
"""

__version__ = "0.1.0"
