"""Readers and writers for text directories, file trees, topics, catalog tables and keyed stores."""
