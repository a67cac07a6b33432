"""Readers and writers: landed tables, the response log and the versioned table store."""
