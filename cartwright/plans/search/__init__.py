"""Substring search: case-sensitive on customer emails, case-insensitive on product names.

Search terms are matched literally, without trimming or normalization, and are accent-sensitive.
"""
