"""Readers and writers: forum tables, thread JSON, manifests and the output-table contracts."""
