"""Readers for raw deliveries and listings."""
