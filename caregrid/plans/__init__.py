"""Runnable jobs: raw folder in, cleaned tables and measures out."""
