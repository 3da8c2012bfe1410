"""Incremental jobs over arriving files: session counts, current event versions, exam conversion."""
