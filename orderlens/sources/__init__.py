"""Readers and writers: raw order lines, rule tables, stored outputs."""
