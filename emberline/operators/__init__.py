"""Composable DataFrame transformations used by the jobs and queries."""
