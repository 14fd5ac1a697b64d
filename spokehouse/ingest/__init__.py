"""Bronze layer: load CSV files into raw tables, infer their schemas and audit them."""
