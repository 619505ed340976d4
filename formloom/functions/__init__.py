"""Column expressions: lenient cell parsers, null-aware logic, column selectors, header normalization and record ids."""
