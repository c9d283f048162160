"""Column expressions shared by the operators: JSON typing, times, geometry, encoding."""
