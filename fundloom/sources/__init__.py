"""Dataset schemas, file readers and writers."""
