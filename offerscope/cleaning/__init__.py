"""Transform raw nested records into clean offers and fact tables, with data quality checks."""
