"""Streaming jobs. Each run processes the files added since the previous run and then stops.

Every job takes a ``state`` directory that must be accessible to all executors and stay the same
across runs. Micro-batches are idempotent, so replaying one after a restart is safe.
"""
