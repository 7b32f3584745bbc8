"""Streaming queries that incrementally update tables as files arrive.

The queries use no watermarks or state stores. State lives in the target table, so late data is never dropped.
"""
