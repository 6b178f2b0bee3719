"""Dataset plans: bronze, silver and gold builders, reports and loads."""
