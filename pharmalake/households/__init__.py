"""Household data from the Medical Expenditure Panel Survey (MEPS): fills, conditions and persons."""
