"""Structured Streaming jobs.

These jobs do not use watermarks, so late-arriving changes are never dropped. Each
job checkpoints its progress in the state folder and resumes from there on restart.
"""
