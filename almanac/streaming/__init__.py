"""Structured Streaming jobs that incrementally maintain a stored result.

Events in the rating feed can be arbitrarily late, so no job sets a watermark, which would drop late events.
Results are independent of arrival order and micro-batch boundaries.
"""
