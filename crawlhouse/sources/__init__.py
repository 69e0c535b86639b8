"""Readers and writers at the edges: stored tables, landing files, JDBC and
remote scraper datasets."""
