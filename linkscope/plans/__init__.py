"""Jobs and queries over stored tables, each a function of (spark, data_dir)."""
