"""Reports on the mart and the star schema."""
