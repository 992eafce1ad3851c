"""feedloom: Spark jobs that turn landed reviews, social posts, web pages and
directory text into per-company feedback, contact and directory tables.

Operators are plain ``DataFrame -> DataFrame`` functions that chain with
``DataFrame.transform``; jobs in :mod:`feedloom.plans` wire them to tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
