"""DataFrame-to-DataFrame operators: cleaning, ranking, snapshots and advice."""
