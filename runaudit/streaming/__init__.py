"""Structured Streaming jobs that incrementally update the stored tables.

No watermarks are set, because an audit must not drop late-arriving data. Each ``start`` function processes
all available data and stops, or keeps running if ``every`` specifies a trigger interval.
"""
