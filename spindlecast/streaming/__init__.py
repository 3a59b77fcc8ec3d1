"""Structured Streaming jobs that incrementally update stored tables.

Readings arrive weeks late and corrections replace earlier values, so watermarks cannot be used and streaming state
could never be evicted. State is kept in partitioned tables instead, and a micro-batch reads only affected partitions.
"""
