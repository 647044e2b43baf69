"""End-to-end jobs. Each public function takes a SparkSession and the folder of input
tables (and, for jobs that write, an output folder) and returns a DataFrame."""
