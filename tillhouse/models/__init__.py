"""Silver dimension and fact tables, and gold marts."""
