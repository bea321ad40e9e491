"""Writers for datasets, snapshots, per-site sheets and incrementally updated tables."""
