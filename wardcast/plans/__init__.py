"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that persist tables or reports also take ``output_dir``. Pass the same directory on every run
to resume from the stored state, or omit it to use a new one under the shared checkpoint directory.
"""
