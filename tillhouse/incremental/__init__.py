"""Incremental table updates that rewrite only the daily partitions affected by a batch."""
