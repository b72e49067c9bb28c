"""Reports, end-to-end jobs and the per-query entry points over a table folder."""
