"""Column expressions. Arguments are columns or column names."""
