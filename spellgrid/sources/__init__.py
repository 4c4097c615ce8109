"""Readers and writers for input tables, CSV directories, chunked arrays and result tables."""
