"""DataFrame-to-DataFrame operators. Each works on stored tables and, unless its
docstring says otherwise, on streaming DataFrames as well."""
