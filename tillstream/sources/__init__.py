"""Readers for the lake, the mailbox export and warehouse tables, and the table sinks."""
