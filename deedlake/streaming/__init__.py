"""Structured Streaming jobs that keep the lake up to date as data arrives.

Each job takes a streaming DataFrame and a ``Lake`` and returns a ``DataStreamWriter`` that
checkpoints to the lake; the caller sets the trigger and starts the query. Every sink is idempotent,
so batch boundaries, arrival order and restarts do not affect the stored result. Lines may arrive
years late, so no job uses a watermark or drops late rows. ``jobs`` runs each job on a data folder.
"""
