"""Writers for the files that tenants and prep centres receive."""
