"""Batch jobs that write data: download, landing, crawling, loading and table maintenance."""
