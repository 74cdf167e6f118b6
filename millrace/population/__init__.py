"""Demographic rates, projections and models from workbooks of population by area, year and age.

Rows are first deduplicated by sheet, area and year. Each area then has at most one row per sheet and
calendar year, so window partitions keyed by area are small.
"""
