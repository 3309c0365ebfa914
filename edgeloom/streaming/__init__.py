"""Tables maintained incrementally from streams of trips and links.

Late data is never dropped, so no job sets a watermark. Stateful jobs use Spark's state store
and configure the RocksDB provider themselves.
"""
