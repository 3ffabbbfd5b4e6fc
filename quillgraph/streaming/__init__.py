"""Streaming jobs that incrementally update a stored table as new input arrives.

Each run processes the files added since the last run with the same ``out_dir`` and returns the
table. Rows may be duplicated or arrive weeks late and must still be counted exactly once, so no
watermark can safely expire the state. State is kept by key in Spark's state store, and each batch
writes only its own changes, so its cost does not grow with the history.
"""
