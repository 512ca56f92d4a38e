"""Source schemas, loaders, listings and the table store."""
