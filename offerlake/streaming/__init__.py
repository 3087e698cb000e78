"""Structured Streaming jobs: landed data is processed as it arrives, with checkpoints.

Each job reads a table folder with the file stream source, runs until the data
present is processed (``availableNow``), and can be stopped and restarted at any
point: progress lives in the checkpoint, and every write is keyed by batch id so a
replayed micro-batch replaces its own output instead of adding a copy.
"""
