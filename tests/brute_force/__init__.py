"""Plain Python reference implementations that compute each job's expected output.

Each function is named after its job, takes the ``Tables`` of an input directory and returns tuples.
They share no code with the library, and quadratic runtime is acceptable.
"""
