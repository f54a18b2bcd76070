"""Readers and writers: text lines, JSON documents, topics, archives and
search-index exports."""
