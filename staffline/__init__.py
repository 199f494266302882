"""Spark batch and streaming jobs for workforce data.

The package loads, checks, merges and reports on HR tables (employees,
accounts, leave, payroll, holidays, grievances, resignations) and the staff
change feed, using DataFrame operations that Spark plans and distributes.
"""

__all__ = ["schema"]
