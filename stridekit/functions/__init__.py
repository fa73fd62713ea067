"""Column-expression helpers shared by the jobs: units, text formats, parsing.

All of them build built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""
