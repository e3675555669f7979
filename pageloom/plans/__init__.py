"""Jobs: whole units of work over a folder of logged tables, each ``job(spark, base_dir)``."""
