"""Readers for the raw tables and streams the jobs consume."""
