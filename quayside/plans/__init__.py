"""Port domain tables, each defined as a DataFrame transformation."""
