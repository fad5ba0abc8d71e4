"""Analytics operators: functions from DataFrames to DataFrames.

Operators are compositions of Spark's own relational operators and built-in
expressions, so Catalyst can prune columns, push filters and choose join strategies.
Only ``loyalty.recommend_items`` runs Python, on Arrow batches, for its matrix product.
No operator collects rows whose number grows with the feeds.
"""
