"""Reusable DataFrame transformations used to build the reports.

The operators share three column names. ``period`` is the integer index of a day, month, quarter or year
in a ``Calendar``; ``first_period`` and ``last_period`` are the inclusive bounds of a *span* of periods.
"""
