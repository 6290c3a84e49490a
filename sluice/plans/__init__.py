"""End-to-end batch jobs. Each job reads named tables from a folder, runs the
operators and, where the job has stages, writes them under a run folder."""
