"""Readers and writers: input tables, CSV landing, versioned tables, API responses, exports."""
