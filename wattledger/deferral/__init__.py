"""Estimate the energy savings from deferring jobs by one or two hours.

The energy discounts are assumptions, and rewards combine them with bonus points. Savings are
estimates for comparing policies, not measurements.
"""
