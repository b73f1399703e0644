"""Column rules: built-in Spark expressions that clean one value at a time."""
