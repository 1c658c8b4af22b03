"""Readers and writers for stored tables, feeds, scanner files, results and storage layouts."""
