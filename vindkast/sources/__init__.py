"""Readers and writers: input tables, raw text, logger and station feeds, model extracts."""
