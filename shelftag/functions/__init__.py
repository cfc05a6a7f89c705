"""Spark SQL expression builders.

These functions take and return SQL strings. Most expressions are built once per label, and a string reaches
the JVM in one call whereas a ``Column`` tree takes dozens. Inputs are not escaped, so never pass free text
from users or from the data; operators bind such values with ``lit``.
"""
