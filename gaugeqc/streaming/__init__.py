"""Incremental and streaming maintenance of the clean readings table and its gaps."""
