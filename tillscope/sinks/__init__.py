"""Writers for published tables, reports and tables that support upserts by key."""
