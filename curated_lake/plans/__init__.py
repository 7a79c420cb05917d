"""Film jobs. Each public job is a function of (spark, source_dir) returning a DataFrame;
the building blocks they compose take and return DataFrames."""
