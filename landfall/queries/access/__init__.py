"""Queries for directory sync, ACL documents and access reports."""
