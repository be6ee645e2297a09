"""Generic table operators: cleaning, reshaping, loads and quality checks."""
