"""kaiten: a Spark-native warehouse for a multi-store sushi restaurant chain.

The chain's point-of-sale, purchasing and stock systems export raw tables.
kaiten loads them into typed *bronze* tables, cleans and deduplicates them into
a *silver* star schema (stores, products, ingredients, batches, recipes, sales,
purchasing, stock movements, calendar) and publishes *gold* reports on revenue,
profit, waste, expiry and stock.  On top of that it offers operational
analytics, data-quality profiles, incremental and streaming maintenance jobs.

Every step is a function from DataFrames to a DataFrame built from Spark's
built-in operators, so Catalyst can prune columns, push filters into the
Parquet scan and pick join strategies at run time.
"""

__version__ = "0.1.0"
