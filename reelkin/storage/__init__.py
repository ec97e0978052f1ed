"""Storage layer: scratch tables used within a run and tables persisted across runs."""
