"""Predefined queries, each a function of a SparkSession and a directory of input tables.

A query that writes data runs its job in a scratch warehouse in the cluster's shared directory and
returns the stored rows. To use a persistent warehouse, call the job directly.
"""
