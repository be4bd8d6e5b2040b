"""Single-machine reference implementations of jobs that cannot be expressed in SQL.

They use the standard library's CSV, zip, gzip, HTML and URL handling and share no code with
wharfline. Each takes a data directory and yields the expected rows for the job of the same name.
"""
