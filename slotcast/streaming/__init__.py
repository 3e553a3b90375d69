"""Structured Streaming jobs.

Each job's ``writers`` method builds configured writers for an input stream; the caller sets the
trigger and starts them. Its ``read`` method returns the stored result. All jobs resume from their
checkpoints without losing or duplicating input.

When arbitrarily late rows must be counted, no watermark can safely evict state. Those jobs keep
their totals in the output table instead, and each batch reads only the weeks that it affects.
"""
