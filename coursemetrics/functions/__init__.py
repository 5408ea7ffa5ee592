"""Column expressions shared by the operators: text cleaning, parsing, points, calendar."""
