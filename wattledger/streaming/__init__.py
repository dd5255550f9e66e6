"""Streaming jobs that incrementally update stored tables.

Each run processes the data that arrived since the last run with the same output directory and then
exits, so any scheduler can trigger it. Late data is never dropped: a correction may arrive months
after its event time. That rules out watermarks, and without one, executor state would grow
unbounded. The stored tables therefore serve as the state. Each micro-batch is merged into them by
version, which makes the result independent of arrival order, batch size and duplicate delivery.
"""
