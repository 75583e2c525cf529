"""Incremental jobs over raw visit exports as they are appended."""
