"""cellweave: load relational tables into sorted, versioned cells and read them back, on Spark."""
