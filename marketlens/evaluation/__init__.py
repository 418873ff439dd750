"""Evaluate an analytics agent on its query results rather than its SQL.

An attempt is one question in one run. Duplicate records count as a single attempt.
"""
