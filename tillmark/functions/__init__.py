"""Column expressions that accept column names or SQL expressions and run entirely in the JVM.

Long expressions are written as SQL strings, here and in the operators. Spark parses a string in
one call, whereas every `Column` operation costs several Py4J round trips.
"""
