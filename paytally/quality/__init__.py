"""Data-quality rules, audits and profiles."""
