"""Readers and writers: raw tables, landed CSV lines, snapshots, payloads, warehouse."""
