"""Column expressions shared by the operators, built only from Spark built-ins."""
