"""Raw tables in and results out: declared schemas, Parquet and CSV readers,
the quarantining raw load and its restartable form, preflights, and table
storage in a catalog database."""
