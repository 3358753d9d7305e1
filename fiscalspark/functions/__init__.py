"""Column-level building blocks: cleaning, strict and lenient casts, formatting."""
