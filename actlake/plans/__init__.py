"""Query plans over the activity tables: each function takes (spark, data_dir) and returns a DataFrame.

The modules group the plans by subject: ``daily`` and ``monthly`` calendars,
``users`` and ``sessions``, ``products``, ``files`` (file-level quality and
load-order views), ``backfill`` (raw CSV lines), ``exports``, ``requests`` and
``models``.  Each plan that has an exact answer carries reference SQL beside it
(a ``*_SQL`` constant, DuckDB dialect, over views named after the tables) that
the tests compare it with.
"""
