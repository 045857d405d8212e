"""File, table and catalog input and output."""
