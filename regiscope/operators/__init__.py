"""DataFrame-to-DataFrame steps: layout folding, cleaning, lookups, measures."""
