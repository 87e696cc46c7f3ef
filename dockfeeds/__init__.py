"""Spark jobs that turn archives of docking-station feed snapshots into analysis-ready tables.

The archive holds two JSON feeds per bike-share network: availability (bikes and free locks per
station) and stations (name, capacity, position). The jobs split stored files into lines, parse
every line as one feed document with the feed's validity rules, keep one metadata record per
station, attach it to every availability observation and write text or typed tables. Every step
is a DataFrame transformation built from Spark's own column functions.
"""

__all__ = ["schema", "session"]
