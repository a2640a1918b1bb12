"""Column expressions that require no shuffle and support both batch and streaming DataFrames."""
