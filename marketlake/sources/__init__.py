"""Readers and writers: the raw tables, the versioned lake tables and the click topic folder."""
