"""File I/O: input tables, feed formats, stored tables and scratch space."""
