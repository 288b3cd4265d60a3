"""Complete jobs and reports. Each public function takes ``(spark, folder)``, where ``folder`` holds the landed
tables as ``<name>.parquet``, plus keyword parameters (``now``, ``host``, ``start``, ``out``...) with the jobs'
defaults, and returns a DataFrame: the report itself, or a job's committed output read back."""
