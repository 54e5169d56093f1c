"""Readers and writers: feed listing, landing zone, archives, export files and tables."""
