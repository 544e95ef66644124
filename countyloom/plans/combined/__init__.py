"""Reports that combine the county master with the collected business data."""
