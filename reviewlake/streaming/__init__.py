"""Structured Streaming jobs over the review topic and the Bronze inbox.

Every query writes through `foreachBatch` into a folder per micro-batch, which a
replayed batch overwrites, so a restart from the checkpoint never doubles data.
"""
