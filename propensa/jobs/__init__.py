"""Production jobs that read a directory of raw tables and write results and reports."""
