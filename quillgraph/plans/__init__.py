"""Execution planning utilities: lineage truncation and stage parallelism."""
