"""Jobs that write tables: full overwrites, quarantines, keyed publishing,
upserts of the newest statistics, and incremental file-by-file loads."""
