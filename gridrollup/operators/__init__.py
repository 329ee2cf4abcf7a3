"""DataFrame-to-DataFrame operators: rollups, upserts, as-of lookups, checks."""
