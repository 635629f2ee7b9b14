"""Structured Streaming jobs over arriving corpus lines.

Lines are read from a folder as they land; the file manifest and stopword
lists are static lookups. Progress lives in a checkpoint folder, so a
stopped job resumes where it left off, and redelivered lines are dropped by
streaming deduplication on ``line_id``.
"""
