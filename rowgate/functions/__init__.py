"""Column functions for JSON, numbers, text and addresses."""
