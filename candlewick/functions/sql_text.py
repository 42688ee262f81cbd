"""Helpers for building expressions as Spark SQL strings.

Deeply nested lambdas are more readable in SQL, and an expression built from a string takes a single
JVM call where the Column API needs thousands.
"""


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` so each binding is evaluated once. Bindings may reference earlier ones.

    Spark does not eliminate common subexpressions inside lambdas, so without this a response would
    be parsed again for each of its records. ``aggregate`` over an empty array passes its initial
    value to the finish lambda and, unlike ``transform``, does not copy the result.
    """
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"
    return body
