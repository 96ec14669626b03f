"""Compile a contract into the column expressions that enforce it."""
