"""Data models: staging views, per-order roll-ups, the reconciliation mart and the star schema."""
