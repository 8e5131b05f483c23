"""Shared expression builders that return Spark SQL strings.

A SQL string is parsed in one JVM call, whereas each `Column` operation takes several. For tables this wide,
that saves seconds every time a plan is built, including in every streaming micro-batch.
"""
