"""Readers and writers for input tables, data lake stores, audit logs, snapshots and dataset exports."""
