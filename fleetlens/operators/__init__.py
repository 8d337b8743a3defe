"""Analyses over whole tables, as functions from DataFrames to DataFrames.

Modules by domain: ``field`` (landing-folder feeds), ``registry`` (fleet units kept in
step with field reports), ``fleet`` (installed base, warranties, proposals),
``consumables``, ``sales``, ``market``, ``investment``, ``quality`` (constraint checks),
``defaults`` (declared column defaults), ``forecast`` (win forecasting) and ``ordering``
(distributed consecutive numbering).
"""
