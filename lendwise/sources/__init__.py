"""Readers and writers for the loan tables, yield files and report folders."""
