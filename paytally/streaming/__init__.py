"""Streaming jobs.

Each ``build_..._writer`` function takes input streams and returns an unstarted writer that stores its tables
and checkpoint under ``out``. Each named query runs its writers until all available input is processed, so
rerunning it with the same ``out`` processes only new data.
"""
