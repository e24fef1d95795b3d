"""Runnable jobs, grouped by area. Each reads its input tables from a data directory and returns a DataFrame.

Jobs that write output take an `output_dir`, which defaults to scratch space. Streaming jobs replay their whole
input table in arrival order, at most `max_per_trigger` rows per micro-batch, and restart once during the replay.

Where a job can be expressed in plain SQL, an adjacent `<job>.sql` file defines its result in DuckDB's dialect.
That SQL is not written to scale; it is the reference implementation that the tests compare the job against.
"""
