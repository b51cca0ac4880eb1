"""Restartable end-to-end jobs that read input directories and write tables."""
