"""Readers for the raw inputs: tables, station text files, messages and streams."""
