"""Column-expression helpers: everything here returns a Spark ``Column``."""
