"""Batch jobs that write data: collect, clean, publish, full refresh and incremental loads."""
