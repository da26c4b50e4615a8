"""Predefined jobs over a folder of source tables, each a function of `(spark, data_dir)`.

`data_dir` contains one `<table>.parquet` per source table. Other parameters have defaults. Jobs
that write output take a `target` folder, which uses the standard warehouse layout. Without one,
they write to a scratch folder that lasts until the application ends.

`sql/<job>.sql` is the DuckDB reference query for a job with its default parameters. The tests
compare each job's output against it.
"""
