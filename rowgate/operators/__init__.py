"""Generic DataFrame operators that work with any contract and table."""
