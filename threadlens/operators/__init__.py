"""Relational operators over forum DataFrames."""
