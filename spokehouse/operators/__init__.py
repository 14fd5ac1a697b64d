"""Generic DataFrame transformations that are independent of the retail schema."""
