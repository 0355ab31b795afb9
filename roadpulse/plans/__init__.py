"""Runnable jobs: each takes a session and the folder holding the tables and
returns its result as a DataFrame (writing datasets, models and rejects
into the session's shared checkpoint folder where the job produces them)."""
