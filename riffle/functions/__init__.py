"""Column expressions: field splitting, strict parsing and validity checks.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""
