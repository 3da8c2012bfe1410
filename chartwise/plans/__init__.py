"""Reports and conversions composed from the operators.

Every public plan takes ``(spark, root, ...)``: the session, the folder that
holds the source tables, then its parameters with defaults.  Frame-level
versions (suffix ``_frames`` or plain operators) take DataFrames so the plans
compose without re-reading tables.
"""
