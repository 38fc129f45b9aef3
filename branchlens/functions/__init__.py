"""Row-level expressions, written as Spark SQL strings.

A report has about ninety columns. Passing an expression to Spark as a string takes one JVM call, whereas
building a tree of ``Column`` objects takes dozens, and Catalyst gets the same plan either way.
"""
