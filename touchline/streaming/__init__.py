"""Streaming jobs that update stored results as data arrives and resume from checkpoints."""
