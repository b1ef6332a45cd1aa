"""Analyses implemented as DataFrame transformations. They never read the system clock or reference file paths."""
