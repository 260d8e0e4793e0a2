"""Structured Streaming jobs.

Results are independent of batch sizes and restarts. Arrival order matters only where it is part of a job's
semantics: which item is ingested first for a week, and which reports arrive after a week has closed.
"""
