"""The jobs: sales reports, the bronze/silver/gold lake build, lake log analysis, the sales
model, interaction datasets and next-item recommendation. Each job has a DataFrame-level function
and a `*_job(spark, data_dir)` entry point that reads the raw tables it needs."""
