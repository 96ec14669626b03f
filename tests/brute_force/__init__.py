"""Pure-Python reference implementations that compute expected job output without using the library.

Each function is named after its job, takes :class:`~tests.brute_force.tables.Tables`, and yields
tuples in the job's column order.
"""
