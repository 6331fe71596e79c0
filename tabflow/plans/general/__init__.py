"""Generic jobs that run on any table."""
