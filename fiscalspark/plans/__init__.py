"""Composed plans: the lazy model of derived tables and the rebuild job."""
