"""The jobs. Each takes a session and the folder of the input tables, and returns its result as a DataFrame.

A job that also stores tables or models takes an ``output_dir``. Without one it stores them in the cluster's
shared scratch folder. The folder ``sql`` states in plain SQL what most jobs return; the tests hold them to it.
"""
