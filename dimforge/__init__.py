"""dimforge: warehouse data modelling on Spark.

Composable DataFrame operators that turn raw facts and event logs into
cumulative dimensions, type-2 slowly changing dimensions, deduplicated fact
tables, property graphs, activity date lists and bitmaps, and monthly metric
arrays, with incremental updates and key and domain checks.
"""
