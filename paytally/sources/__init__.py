"""I/O for landed sources, CSV files, stored tables and scratch space."""
