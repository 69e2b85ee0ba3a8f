"""Column functions and small per-file helpers (workbooks, HTML) used by the operators."""
