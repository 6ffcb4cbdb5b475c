"""Reconciliation break analysis, orphan payment matching and case grouping for investigators."""
