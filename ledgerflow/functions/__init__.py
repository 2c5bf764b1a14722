"""Column expressions: null tokens, lenient casts, the integrity rules and exact money sums.

Every function returns a built-in Spark ``Column``, so it runs inside
whole-stage code generation with no Python in the hot path.
"""
