"""Structured Streaming support for export, ingestion, rollups and keyed tables.

Each function starts a query and returns it. With an ``interval`` such as ``"10 seconds"``, the
query runs until stopped; otherwise it processes the available data and terminates. Progress is
saved in ``checkpoint``, and restarting from the same checkpoint neither loses nor duplicates rows.
"""
