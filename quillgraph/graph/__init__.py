"""Graphs represented as vertex and edge DataFrames, and algorithms for computing graph metrics."""
