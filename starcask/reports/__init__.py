"""Reports on sales, customers, staff, prices and stock."""
