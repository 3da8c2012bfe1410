"""Reusable DataFrame -> DataFrame operators.

Operators take column names and know nothing about hospitals; the plans bind
them to the source schemas.
"""
