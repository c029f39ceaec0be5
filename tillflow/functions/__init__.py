"""Column expressions: sale-time parsing, text clean-up and exact number
conversion. Each returns a Spark ``Column`` built from built-in functions."""
