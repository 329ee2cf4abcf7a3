"""Readers and writers: input tables, raw tables, facts, the message topic."""
