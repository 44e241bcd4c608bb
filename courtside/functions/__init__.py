"""Column expressions shared by the operators: text cleaning, game codes and metrics."""
