"""Cleaning rules and the metric catalogue, as DataFrame-to-DataFrame functions."""
