"""The batch jobs.

Each takes a session and the folder of the input tables, and returns its result as a DataFrame.

A job that writes also takes ``out_dir``, by default a new folder inside the cluster's shared one.
Stores and bar files, which later runs go on with, lie directly in it. All else that a job writes
goes to a folder of its own, ``<out_dir>/runs/<time>``.
"""
