"""Readers and writers: input tables, raw export elements, webhook payloads, the store."""
