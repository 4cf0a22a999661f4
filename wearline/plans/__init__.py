"""End-to-end batch jobs and reports. Each takes a SparkSession and the directories it reads or writes."""
