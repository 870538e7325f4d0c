"""The three monthly pipelines, each a sequence of jobs from inputs to published tables and files.

Every step overwrites its output idempotently, so an interrupted run can safely be restarted.
"""
