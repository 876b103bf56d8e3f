"""Raw extract schemas, readers and writers."""
