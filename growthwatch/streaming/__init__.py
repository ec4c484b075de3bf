"""Streaming jobs that incrementally update a stored table as rows arrive.

Late data is always accepted, so no job uses a watermark, and results do not depend on arrival
order or micro-batch size. Restarting a job with the same workspace resumes it from its
checkpoint.

Each module has a matching `<module>_sql.py` that defines the expected final results in DuckDB SQL for the tests.
"""
