"""Structured Streaming jobs that ingest Parquet files as they arrive in an inbox directory.

Each job has a `catch_up` method, which processes the files added since the last call and then
stops. A job stores its checkpoint and tables under a single working directory, so calling
`catch_up` from a new process resumes where the previous run ended.
"""
