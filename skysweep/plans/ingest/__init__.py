"""Ingestion plans for capture files, legacy reports and incremental loads."""
