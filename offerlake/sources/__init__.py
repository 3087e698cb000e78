"""Readers and writers of the landed responses, Bronze files, Silver snapshots,
the keyed offers table and the alert ledger."""
