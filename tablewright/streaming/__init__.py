"""Streaming jobs that update a table incrementally as files arrive.

Each run processes the files added since the previous run and then stops; rerun with the same output
directory to resume. The jobs use no watermarks, because late data must never be dropped.
"""
