"""Jobs over whole tables, each a function of (spark, folder)."""
