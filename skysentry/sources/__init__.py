"""Readers for the access log, the rule tables and the blacklist archive."""
