"""Column expressions: hash uniforms, name parsing, title maps, derived features.

Every function returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python in the hot path.
"""
