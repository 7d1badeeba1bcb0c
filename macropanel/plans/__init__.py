"""End-to-end jobs that keep the indicator tables and their ranked tables current."""
