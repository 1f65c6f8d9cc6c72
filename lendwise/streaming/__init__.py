"""Incremental jobs: loan snapshots and raw loan files arriving over time."""
