"""Complete jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

A job that writes also takes ``out_dir``. Run again with the same folder it resumes, and repeats nothing. Without
one it writes to a new folder in shared scratch space. It returns what it stored.

Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL, which the tests compare with.
"""
