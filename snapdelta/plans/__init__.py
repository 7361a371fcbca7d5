"""End-to-end jobs.  Each ``*_job``-style function takes a session and the
folder holding the input tables and returns the job's result DataFrame."""
