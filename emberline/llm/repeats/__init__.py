"""Exact substring deduplication of long repeats, using suffix arrays over corpus shards."""
