"""Column expressions for timestamps, market names, monetary amounts and price books."""
