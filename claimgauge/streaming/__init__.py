"""Structured Streaming jobs that keep tables up to date as claims and billing batches arrive.

None of the jobs uses a watermark: lateness is determined by a row's own dates, and late-arriving claims
must never be dropped. Each job stores its checkpoint next to its tables and processes micro-batches
idempotently, so it can restart without losing or duplicating rows.
"""
