"""Reports on warehouse data. Each report is a function that takes a sales DataFrame and returns its result.

Unless documented otherwise, reports use all rows as stored, including duplicates, and compare strings
exactly. Null keys form their own group. Sums and means ignore nulls and return null if there are no values.
"""
