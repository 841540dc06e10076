"""gavel: rank traders by their bid history and advise vehicle auctions, on Spark.

Batch side: validate and deduplicate bids and trader records, rank the top N
traders in each vehicle category, and publish the lists as timestamped
snapshots. Streaming side: match every new vehicle listing with the newest
snapshot and emit the traders to invite, picking up new snapshots without a
restart. Everything is built from DataFrame, Spark SQL and Structured Streaming
operations.
"""
