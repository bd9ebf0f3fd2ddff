"""Named jobs over the stored event tables, each a function of (spark, base_dir)."""
