"""Stateful jobs: versioned publishing, loads, backfills, merges, the daily run."""
