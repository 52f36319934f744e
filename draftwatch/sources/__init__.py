"""Readers for vault tables and storage for job results."""
