"""Whole jobs composed from the operators: the wide profile, the nightly run, incremental refresh."""
