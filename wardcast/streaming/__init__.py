"""Structured Streaming jobs.

Corrections arrive weeks late, so no watermark can determine when a day is final. The jobs
therefore keep their state in stored tables rather than the state store: each micro-batch is
aggregated independently and merged into only the affected partitions, however old they are.
"""
