"""Column expressions shared by the models and reports, using only built-in Spark functions."""
