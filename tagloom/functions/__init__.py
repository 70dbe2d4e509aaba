"""Column expressions: bands, labels, parsing, text and list encodings.

Every function takes and returns ``Column`` objects built from Spark's own
functions, so they stay inside whole-stage code generation.
"""
