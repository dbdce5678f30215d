"""Domain logic as DataFrame transformations. Nothing here reads or writes a table.

Window partitions in this package hold at most one row per calendar day, so their size is bounded for every key. Raw
rows, which are unbounded per key, are aggregated first or processed with :mod:`phenorisk.operators.ordering`.
"""
