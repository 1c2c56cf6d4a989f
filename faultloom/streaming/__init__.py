"""Structured Streaming jobs.

Each job reads new files from a source table's directory and incrementally updates a table in its
``output_dir``. By default it processes all available data and returns that table; given a ``Pace``
with a trigger interval, it runs until stopped. Restarting with the same ``output_dir`` resumes from
the checkpoint. Late rows are never dropped unless the ``Pace`` sets a lateness limit.
"""
