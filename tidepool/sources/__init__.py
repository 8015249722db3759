"""Readers and decoders: landed tables, topic messages and log directories."""
