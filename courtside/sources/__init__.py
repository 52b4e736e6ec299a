"""Readers and writers: landed reports, star tables, exports and storage."""
