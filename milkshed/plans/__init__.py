"""End-to-end jobs that compose operators, update stored tables and write audit outputs."""
