"""Batch jobs: lake loads, mailbox loads and the analytics built on the parsed tables."""
