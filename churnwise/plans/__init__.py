"""Jobs: compositions of the operators over source folders and warehouses."""
