"""Structured Streaming jobs for the three tiers.

Each job reads a stream, transforms it with the same DataFrame operators used
in batch, and writes with a checkpoint so that a restart resumes where the
last committed micro-batch ended.  Bounded runs use ``availableNow``.
"""
