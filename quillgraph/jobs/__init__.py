"""Batch jobs.

A job takes a SparkSession and its input ``data`` (see ``quillgraph.sources.catalog.DataSource``) and returns
its main result as a DataFrame. Jobs that also write tables, files or reports take an ``out_dir``.
"""
