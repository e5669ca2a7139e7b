"""Column-level functions: every rule returns a Spark Column built from built-ins."""
