"""Readers and writers: input tables, topics, the message store, scratch space."""
