"""Readers: input tables, file listings and archives, raw block files and the published
record's shards."""
