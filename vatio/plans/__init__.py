"""Named jobs: each takes (spark, data_dir) and returns the job's result DataFrame.

``data_dir`` holds the message log (``energy_log``) and the stored context
tables (``ctx_*``); jobs read only what they need and let Catalyst prune
columns and push filters into the Parquet scans.
"""
