"""Reports on sales, customers, stock, staff, prices and data quality."""
