"""Where rows come from: catalog tables, views, SQL relations and Parquet folders."""
