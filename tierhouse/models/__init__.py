"""Models trained on an archive of deliveries. Like the reports, each job takes `(spark, source)`."""
