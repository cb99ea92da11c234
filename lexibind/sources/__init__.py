"""Data I/O: table schemas, the store, scratch space, source folders and databases."""
