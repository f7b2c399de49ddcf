"""Structured Streaming jobs that incrementally update tables as deliveries arrive.

Corrections can arrive months late, so the jobs use no watermark and never drop late data. Each job produces
the same result as its batch counterpart, regardless of micro-batch boundaries, arrival order or restarts.
"""
