"""Readers and writers: BED folders, the site catalogue and stored tables."""
