"""Column expressions shared by the operators: JSON decoding, kinds, time."""
