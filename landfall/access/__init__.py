"""Set-based reconciliation of users, groups and grants, rather than one request at a time."""
