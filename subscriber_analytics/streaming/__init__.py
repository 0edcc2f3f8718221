"""Continuous and incremental forms of the cleaning, viewing and profile jobs."""
