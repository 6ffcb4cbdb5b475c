"""Column expressions for money arithmetic, timezone-naive timestamps and strict string parsing."""
