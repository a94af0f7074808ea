"""Structured Streaming jobs: running reports, counts, hourly windows,
name filling and line dedup over files as they arrive.

Every stream checkpoints its progress and state under a checkpoint folder,
and writes through a sink that is idempotent per micro-batch id, so a restart
after a stop neither loses nor double counts rows.
"""
