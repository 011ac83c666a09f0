"""Iterative graph jobs for delegations, groups, forwarding and reporting lines.

Each iteration runs a few joins and aggregations and writes its result to the shared checkpoint directory. Only
counts and sums are collected to the driver to check for convergence.
"""
