"""The batch jobs.

Each takes a session and the folder that holds the input tables, and returns its result as a DataFrame. A job that also
writes reports, tables or models takes an ``output`` folder; without one it uses a new folder in the shared work area.
"""
