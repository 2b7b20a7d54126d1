"""Readers and writers: input tables, CSV exports, stored stages, incrementally updated tables and the run log."""
