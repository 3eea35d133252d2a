"""Storage layer for the landing logs, target tables, control table and run log."""
