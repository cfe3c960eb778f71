"""Reusable DataFrame operators: keep-first, sightings, medians, history merge."""
