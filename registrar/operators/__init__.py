"""DataFrame-to-DataFrame jobs over raw exports and clean snapshots."""
