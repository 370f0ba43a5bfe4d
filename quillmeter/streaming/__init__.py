"""Structured Streaming jobs that incrementally update stored results.

No job sets a watermark: late data is always included, and a single erroneous future timestamp must
not cause subsequent records to be dropped. All jobs can restart without losing or duplicating rows.
"""
