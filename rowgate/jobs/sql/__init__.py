"""DuckDB reference queries over the input tables, used to cross-check the output of some jobs.

Jobs on JSON payloads have no reference query: DuckDB's parser accepts duplicate keys, NaN and
trailing commas, and does not preserve exact numbers, so it cannot tell which payloads are valid.
"""
