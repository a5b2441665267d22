"""Readers and writers: tables, review files, message topics and the review store."""
